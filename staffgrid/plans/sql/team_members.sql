-- Live active reports grouped by the manager number they name.
SELECT organization_id_fk, manager_empid, id, emp_no,
       upper(fname || ' ' || coalesce(mname, '') || ' ' || lname) AS name, mobile, status
FROM employee
WHERE is_deleted = 'N' AND status = 1 AND manager_empid IS NOT NULL AND manager_empid <> ''
ORDER BY organization_id_fk, manager_empid, name NULLS FIRST, id
