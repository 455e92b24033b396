-- Live employees of status 1-4 per tenant and active posting state.
WITH st AS (SELECT organization_id_fk, value, min(state) AS posting_state
            FROM organization_master_posting WHERE status = 1 GROUP BY organization_id_fk, value)
SELECT e.organization_id_fk, st.posting_state, count(*) AS employees
FROM employee e LEFT JOIN st ON st.organization_id_fk = e.organization_id_fk AND st.value = e.posting_location
WHERE e.is_deleted = 'N' AND e.status IN (1, 2, 3, 4)
GROUP BY e.organization_id_fk, st.posting_state
