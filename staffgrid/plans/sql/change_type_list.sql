-- Change types a history can be filtered by.
SELECT id, code, name FROM config_master WHERE type = 'employee_change' ORDER BY name, id
