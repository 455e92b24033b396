-- Live employees whose manager number is self, unknown, deleted or not a flagged manager.
WITH c AS (SELECT id, organization_id_fk, emp_no, manager_empid FROM employee
           WHERE is_deleted = 'N' AND manager_empid IS NOT NULL AND manager_empid <> ''),
h AS (SELECT c.id, count(e.id) AS n, count(e.id) FILTER (WHERE e.is_deleted = 'N') AS n_live,
             count(e.id) FILTER (WHERE e.is_deleted = 'N' AND e.is_manager = 1) AS n_mgr
      FROM c LEFT JOIN employee e ON e.organization_id_fk = c.organization_id_fk AND e.emp_no = c.manager_empid
      GROUP BY c.id)
SELECT * FROM (
  SELECT c.id, c.organization_id_fk, c.manager_empid,
         CASE WHEN c.emp_no = c.manager_empid THEN 'self' WHEN h.n = 0 THEN 'no_such_employee'
              WHEN h.n_live = 0 THEN 'manager_deleted' WHEN h.n_mgr = 0 THEN 'not_flagged_manager' END AS problem
  FROM c JOIN h USING (id)) WHERE problem IS NOT NULL
