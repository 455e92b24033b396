-- Shift codes of live employees without an exact timetable row in their tenant.
SELECT e.organization_id_fk, e.shift,
       CASE WHEN EXISTS (SELECT 1 FROM organization_time_table t WHERE t.organization_id_fk = e.organization_id_fk
                         AND lower(t.shift_code) = lower(e.shift)) THEN 'case_only' ELSE 'none' END AS match,
       count(DISTINCT e.id) AS employees
FROM employee e
WHERE e.is_deleted = 'N' AND e.shift IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM organization_time_table t WHERE t.organization_id_fk = e.organization_id_fk
                  AND t.shift_code = e.shift)
GROUP BY e.organization_id_fk, e.shift
