-- Each employee's latest change-log row of each type.
SELECT employee_id_fk, type_of_change, id, reason_of_change, change_details, create_datetime, created_by FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id_fk, type_of_change ORDER BY create_datetime DESC, id DESC) AS rn
  FROM employee_change_log) WHERE rn = 1
