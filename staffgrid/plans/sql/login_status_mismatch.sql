-- Login rows out of step with their employee.
SELECT * FROM (
  SELECT u.employee_id_fk, u.username, u.isactive, e.status AS employee_status, e.mobile,
         e.id IS NULL AS employee_missing,
         e.id IS NOT NULL AND u.isactive IS DISTINCT FROM e.status AS status_mismatch,
         e.id IS NOT NULL AND u.username IS DISTINCT FROM e.mobile AS username_mismatch
  FROM user_login u LEFT JOIN employee e ON e.id = u.employee_id_fk)
WHERE employee_missing OR status_mismatch OR username_mismatch
