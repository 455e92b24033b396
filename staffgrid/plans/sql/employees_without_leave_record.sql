-- Live status 1-2 employees with no leave-master row.
SELECT e.organization_id_fk, e.id, e.emp_no, upper(e.fname || ' ' || coalesce(e.mname, '') || ' ' || e.lname) AS name
FROM employee e LEFT JOIN employee_leave_master l ON l.employee_id_fk = e.id
WHERE e.is_deleted = 'N' AND e.status IN (1, 2) AND l.employee_id_fk IS NULL
ORDER BY e.organization_id_fk, name NULLS FIRST, e.id
