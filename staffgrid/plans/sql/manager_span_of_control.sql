-- Direct and active reports of every live flagged manager.
SELECT m.id, m.organization_id_fk, m.emp_no,
       count(r.id) AS direct_reports, count(r.id) FILTER (WHERE r.status = 1) AS active_reports
FROM employee m
LEFT JOIN employee r ON r.is_deleted = 'N' AND r.organization_id_fk = m.organization_id_fk
                     AND r.manager_empid = m.emp_no AND r.id <> m.id
WHERE m.is_deleted = 'N' AND m.is_manager = 1
GROUP BY m.id, m.organization_id_fk, m.emp_no
