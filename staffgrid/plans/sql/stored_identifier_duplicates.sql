-- Identifier values held by two or more employees of a tenant (lower-cased).
WITH v AS (
  SELECT organization_id_fk, id, 'mobile' AS field, lower(mobile) AS value FROM employee
  UNION ALL SELECT organization_id_fk, id, 'email', lower(email) FROM employee
  UNION ALL SELECT organization_id_fk, id, 'aadhaar_no', lower(aadhaar_no) FROM employee
  UNION ALL SELECT organization_id_fk, id, 'uan_no', lower(uan_no) FROM employee
  UNION ALL SELECT organization_id_fk, id, 'esic_no', lower(esic_no) FROM employee
  UNION ALL SELECT organization_id_fk, id, 'pan_no', lower(pan_no) FROM employee)
SELECT organization_id_fk, field, value, count(DISTINCT id) AS holder_count,
       list_sort(list(DISTINCT id)) AS holder_ids
FROM v WHERE value IS NOT NULL AND value <> ''
GROUP BY organization_id_fk, field, value HAVING count(DISTINCT id) >= 2
