-- Stored fourth-Saturday flags that disagree with the rule mappings.
SELECT * FROM (
  SELECT e.id, e.organization_id_fk, e.is_4th_saturday_allowed AS stored_flag,
         CASE WHEN EXISTS (SELECT 1 FROM employee_rule_mapping r
                           WHERE r.employee_id_fk = e.id AND r.rule_code = '4TH_SATURDAY_APPLICABLE')
              THEN 'Y' ELSE 'N' END AS expected_flag
  FROM employee e) WHERE stored_flag IS DISTINCT FROM expected_flag
