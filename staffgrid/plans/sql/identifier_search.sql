-- Tenant 7's live employees with Aadhaar 263742571941, with offices, rules and shift timings.
WITH offices AS (
  SELECT m.employee_id_fk, string_agg(DISTINCT l.name, ',' ORDER BY l.name) AS office_locations
  FROM employee_location_mapping m JOIN employee_location l ON l.location_code = m.location_code
  GROUP BY m.employee_id_fk),
rules AS (SELECT employee_id_fk, string_agg(DISTINCT rule_code, ',' ORDER BY rule_code) AS rule_codes
          FROM employee_rule_mapping WHERE rule_code IS NOT NULL GROUP BY employee_id_fk),
shift AS (
  SELECT * FROM (
    SELECT organization_id_fk, lower(shift_code) AS k, shift_name, in_time, out_time,
           row_number() OVER (PARTITION BY organization_id_fk, lower(shift_code)
                              ORDER BY create_datetime NULLS FIRST, shift_name NULLS FIRST, in_time NULLS FIRST) AS rn
    FROM organization_time_table) WHERE rn = 1)
SELECT e.id, e.emp_no, upper(e.fname || ' ' || coalesce(e.mname, '') || ' ' || e.lname) AS name, e.status,
       o.office_locations, r.rule_codes, s.shift_name, s.in_time, s.out_time
FROM employee e
LEFT JOIN offices o ON o.employee_id_fk = e.id
LEFT JOIN rules r ON r.employee_id_fk = e.id
LEFT JOIN shift s ON s.organization_id_fk = e.organization_id_fk AND s.k = lower(e.shift)
WHERE e.is_deleted = 'N' AND e.organization_id_fk = 7 AND lower(e.aadhaar_no) = lower('263742571941')
ORDER BY name NULLS FIRST, e.id
