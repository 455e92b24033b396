-- The deactivation reason shown on each employee's profile.
WITH ranked AS (
  SELECT employee_id_fk, type_of_change, reason_of_change,
         row_number() OVER (PARTITION BY employee_id_fk ORDER BY create_datetime DESC, id DESC) AS rn_any,
         row_number() OVER (PARTITION BY employee_id_fk, type_of_change = 'DEACTIVATE_EMPLOYMENT'
                            ORDER BY create_datetime DESC, id DESC) AS rn_type
  FROM employee_change_log)
SELECT e.id,
       CASE WHEN la.type_of_change = 'ACTIVATE_EMPLOYMENT' THEN '' ELSE ld.reason_of_change END
         AS deactivation_reason
FROM employee e
LEFT JOIN ranked la ON la.employee_id_fk = e.id AND la.rn_any = 1
LEFT JOIN ranked ld ON ld.employee_id_fk = e.id AND ld.rn_type = 1 AND ld.type_of_change = 'DEACTIVATE_EMPLOYMENT'
