-- Live flagged managers of status 1 or 2.
SELECT organization_id_fk, id, emp_no, upper(fname || ' ' || coalesce(mname, '') || ' ' || lname) AS name
FROM employee WHERE is_deleted = 'N' AND is_manager = 1 AND status IN (1, 2)
ORDER BY organization_id_fk, name NULLS FIRST, id
