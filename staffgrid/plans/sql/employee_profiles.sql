-- Full profile of every employee id.
WITH office AS (
  SELECT employee_id_fk, office_location, location_code FROM (
    SELECT m.employee_id_fk, l.name AS office_location, l.location_code,
           row_number() OVER (PARTITION BY m.employee_id_fk ORDER BY l.location_code, l.id) AS rn
    FROM employee_location_mapping m JOIN employee_location l ON m.location_code = l.location_code) WHERE rn = 1),
rules AS (
  SELECT m.employee_id_fk, string_agg(DISTINCT m.rule_code, ',' ORDER BY m.rule_code) AS rule_code,
         string_agg(DISTINCT c.name, ',' ORDER BY c.name) AS rule_name
  FROM employee_rule_mapping m LEFT JOIN config_master c ON c.id = m.rule_id_fk GROUP BY m.employee_id_fk),
people AS (
  SELECT organization_id_fk, emp_no, pname, mobile FROM (
    SELECT organization_id_fk, emp_no, upper(fname || ' ' || mname || ' ' || lname) AS pname, mobile,
           row_number() OVER (PARTITION BY organization_id_fk, emp_no ORDER BY id) AS rn
    FROM employee WHERE emp_no IS NOT NULL) WHERE rn = 1),
shift AS (
  SELECT * FROM (
    SELECT organization_id_fk, lower(shift_code) AS k, shift_name, in_time, out_time, in_grace_time,
           row_number() OVER (PARTITION BY organization_id_fk, lower(shift_code)
                              ORDER BY create_datetime NULLS FIRST, shift_name NULLS FIRST, in_time NULLS FIRST) AS rn
    FROM organization_time_table) WHERE rn = 1),
post AS (SELECT organization_id_fk, value, min(state) AS posting_state
         FROM organization_master_posting WHERE status = 1 GROUP BY organization_id_fk, value),
ranked AS (
  SELECT employee_id_fk, type_of_change, reason_of_change,
         row_number() OVER (PARTITION BY employee_id_fk ORDER BY create_datetime DESC, id DESC) AS rn_any,
         row_number() OVER (PARTITION BY employee_id_fk, type_of_change = 'DEACTIVATE_EMPLOYMENT'
                            ORDER BY create_datetime DESC, id DESC) AS rn_type
  FROM employee_change_log),
org AS (SELECT id, min(name) AS org_name FROM organization GROUP BY id)
SELECT e.id, e.organization_id_fk, e.emp_no, upper(e.fname || ' ' || e.mname || ' ' || e.lname) AS name,
       o.office_location, o.location_code, r.rule_code, r.rule_name, g.org_name,
       m.pname AS manager_name, m.mobile AS manager_contact_number,
       s.shift_name, s.in_time, s.out_time, s.in_grace_time, u.pname AS updated_by_name, p.posting_state,
       strftime(e.date_of_leaving, '%Y-%m-%d') AS date_of_leaving,
       CASE WHEN la.type_of_change = 'ACTIVATE_EMPLOYMENT' THEN '' ELSE ld.reason_of_change END AS deactivation_reason
FROM employee e
LEFT JOIN office o ON o.employee_id_fk = e.id
LEFT JOIN rules r ON r.employee_id_fk = e.id
LEFT JOIN org g ON g.id = e.organization_id_fk
LEFT JOIN people m ON m.organization_id_fk = e.organization_id_fk AND m.emp_no = e.manager_empid
LEFT JOIN people u ON u.organization_id_fk = e.organization_id_fk AND u.emp_no = e.updated_by
LEFT JOIN shift s ON s.organization_id_fk = e.organization_id_fk AND s.k = lower(e.shift)
LEFT JOIN post p ON p.organization_id_fk = e.organization_id_fk AND p.value = e.posting_location
LEFT JOIN ranked la ON la.employee_id_fk = e.id AND la.rn_any = 1
LEFT JOIN ranked ld ON ld.employee_id_fk = e.id AND ld.rn_type = 1 AND ld.type_of_change = 'DEACTIVATE_EMPLOYMENT'
