-- June 2025 name list: live employees outside tenant 0 who had not left after the month.
SELECT organization_id_fk, id, emp_no, upper(fname || ' ' || coalesce(mname, '') || ' ' || lname) AS name, status,
       strftime(date_of_leaving, '%Y-%m-%d') AS date_of_leaving
FROM employee
WHERE is_deleted = 'N' AND organization_id_fk <> 0
  AND (date_of_leaving IS NULL OR date_of_leaving <= DATE '2025-06-30')
ORDER BY name NULLS FIRST, id
