-- Live employees per tenant and status, with flagged managers.
SELECT organization_id_fk, status, count(*) AS employees,
       count(*) FILTER (WHERE is_manager = 1) AS managers
FROM employee WHERE is_deleted = 'N' GROUP BY organization_id_fk, status
