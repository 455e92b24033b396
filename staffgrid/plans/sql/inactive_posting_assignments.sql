-- Live employees posted to an unknown or inactive location of their tenant.
SELECT * FROM (
  SELECT e.id, e.organization_id_fk, e.posting_location,
         CASE WHEN count(p.value) = 0 THEN 'unknown'
              WHEN count(p.value) FILTER (WHERE p.status = 1) = 0 THEN 'inactive' END AS problem
  FROM employee e LEFT JOIN organization_master_posting p
    ON p.organization_id_fk = e.organization_id_fk AND p.value = e.posting_location
  WHERE e.is_deleted = 'N' AND e.posting_location IS NOT NULL AND e.posting_location NOT IN ('', ' ')
  GROUP BY e.id, e.organization_id_fk, e.posting_location) WHERE problem IS NOT NULL
