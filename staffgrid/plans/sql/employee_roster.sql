-- Roster of live employees of status 1-4, resolved row by row with windows.
WITH office AS (
  SELECT employee_id_fk, office_location FROM (
    SELECT m.employee_id_fk, l.name AS office_location,
           row_number() OVER (PARTITION BY m.employee_id_fk ORDER BY l.location_code, l.id) AS rn
    FROM employee_location_mapping m JOIN employee_location l ON m.location_code = l.location_code) WHERE rn = 1),
rules AS (
  SELECT employee_id_fk, string_agg(DISTINCT rule_code, ',' ORDER BY rule_code) AS rule_code
  FROM employee_rule_mapping WHERE rule_code IS NOT NULL GROUP BY employee_id_fk),
mgr AS (
  SELECT organization_id_fk, emp_no, manager_name FROM (
    SELECT organization_id_fk, emp_no, upper(fname || ' ' || mname || ' ' || lname) AS manager_name,
           row_number() OVER (PARTITION BY organization_id_fk, emp_no ORDER BY id) AS rn
    FROM employee WHERE emp_no IS NOT NULL) WHERE rn = 1),
shift AS (
  SELECT organization_id_fk, k, shift_name FROM (
    SELECT organization_id_fk, lower(shift_code) AS k, shift_name,
           row_number() OVER (PARTITION BY organization_id_fk, lower(shift_code)
                              ORDER BY create_datetime NULLS FIRST, shift_name NULLS FIRST) AS rn
    FROM organization_time_table) WHERE rn = 1),
post AS (SELECT organization_id_fk, value, min(state) AS posting_state
         FROM organization_master_posting GROUP BY organization_id_fk, value),
org AS (SELECT id, min(name) AS org_name, min(code) AS org_code FROM organization GROUP BY id)
SELECT e.organization_id_fk, e.id, e.emp_no, upper(e.fname || ' ' || e.mname || ' ' || e.lname) AS name,
       e.status, e.isblocked, e.is_manager, strftime(e.dob, '%Y-%m-%d') AS dob,
       strftime(e.date_of_joining, '%Y-%m-%d') AS date_of_joining,
       strftime(e.probation_period_end_date, '%Y-%m-%d') AS probation_period_end_date,
       strftime(e.date_of_leaving, '%Y-%m-%d') AS date_of_leaving,
       strftime(e.create_datetime, '%Y-%m-%d %H:%M:%S') AS create_datetime,
       e.shift, s.shift_name, o.office_location, r.rule_code, g.org_name, g.org_code, e.manager_empid,
       m.manager_name, e.posting_location, p.posting_state
FROM employee e
LEFT JOIN office o ON o.employee_id_fk = e.id
LEFT JOIN rules r ON r.employee_id_fk = e.id
LEFT JOIN org g ON g.id = e.organization_id_fk
LEFT JOIN mgr m ON m.organization_id_fk = e.organization_id_fk AND m.emp_no = e.manager_empid
LEFT JOIN shift s ON s.organization_id_fk = e.organization_id_fk AND s.k = lower(e.shift)
LEFT JOIN post p ON p.organization_id_fk = e.organization_id_fk AND p.value = e.posting_location
WHERE e.is_deleted = 'N' AND e.status IN (1, 2, 3, 4)
