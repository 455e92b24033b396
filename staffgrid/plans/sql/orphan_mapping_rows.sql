-- Mapping rows that repeat or point to no employee, location or rule, or disagree on the code.
WITH g AS (
  SELECT 'location' AS bridge, employee_id_fk, location_id_fk AS ref_id, location_code AS code, count(*) AS copies
  FROM employee_location_mapping GROUP BY ALL
  UNION ALL
  SELECT 'rule', employee_id_fk, rule_id_fk, rule_code, count(*) FROM employee_rule_mapping GROUP BY ALL),
refs AS (SELECT 'location' AS bridge, id, location_code AS code FROM employee_location
         UNION ALL SELECT 'rule', id, code FROM config_master),
f AS (
  SELECT g.*, NOT EXISTS (SELECT 1 FROM employee e WHERE e.id = g.employee_id_fk) AS unknown_employee,
         NOT EXISTS (SELECT 1 FROM refs r WHERE r.bridge = g.bridge AND r.id = g.ref_id) AS unknown_ref,
         EXISTS (SELECT 1 FROM refs r WHERE r.bridge = g.bridge AND r.id = g.ref_id)
           AND NOT EXISTS (SELECT 1 FROM refs r WHERE r.bridge = g.bridge AND r.id = g.ref_id AND r.code = g.code)
           AS code_mismatch
  FROM g)
SELECT * FROM f WHERE copies > 1 OR unknown_employee OR unknown_ref OR code_mismatch
