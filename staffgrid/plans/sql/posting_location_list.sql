-- Distinct posting locations of live employees per tenant.
SELECT DISTINCT organization_id_fk, posting_location FROM employee
WHERE is_deleted = 'N' AND posting_location IS NOT NULL AND posting_location <> ''
ORDER BY organization_id_fk, posting_location
