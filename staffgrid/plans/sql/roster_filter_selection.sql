-- Tenant 7's roster under: isblocked 0, managers, rule FLEXI_HOURS, type F, state Varunadesh.
SELECT e.id FROM employee e
WHERE e.is_deleted = 'N' AND e.organization_id_fk = 7 AND e.isblocked = 0 AND e.status IN (1, 2, 3, 4)
  AND e.is_manager = 1 AND e.employee_type = 'F'
  AND EXISTS (SELECT 1 FROM employee_rule_mapping r WHERE r.employee_id_fk = e.id AND r.rule_code = 'FLEXI_HOURS')
  AND e.posting_location IN (SELECT value FROM organization_master_posting
                             WHERE organization_id_fk = 7 AND state = 'Varunadesh')
