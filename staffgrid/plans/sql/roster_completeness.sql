-- Missing Aadhaar and posting counts and sentences per tenant with a roster.
WITH base AS (SELECT * FROM employee WHERE status IN (1, 2, 3, 4)),
tenants AS (SELECT DISTINCT organization_id_fk FROM base WHERE is_deleted = 'N'),
aad AS (SELECT organization_id_fk,
               count(*) FILTER (WHERE status = 1) AS cnt,
               string_agg(coalesce(emp_no, ''), ', ' ORDER BY emp_no NULLS FIRST, id) AS lst
        FROM base WHERE aadhaar_no IS NULL OR aadhaar_no = '' GROUP BY organization_id_fk),
loc AS (SELECT organization_id_fk, count(*) AS cnt,
               string_agg(coalesce(emp_no, ''), ', ' ORDER BY emp_no NULLS FIRST, id) AS lst
        FROM base WHERE posting_location IS NULL OR posting_location IN ('', ' ') GROUP BY organization_id_fk)
SELECT t.organization_id_fk,
       coalesce(a.cnt, 0) AS aadhaar_not_assigned_count,
       CASE WHEN coalesce(a.cnt, 0) = 0 THEN ''
            ELSE a.cnt || ' employee (' || a.lst || ') don''t have an Aadhaar number assigned.' END
         AS aadhaar_not_provided_message,
       coalesce(l.cnt, 0) AS loc_not_assigned_count,
       CASE WHEN coalesce(l.cnt, 0) = 0 THEN ''
            ELSE l.cnt || ' employee (' || l.lst || ') don''t have a Posting Location assigned.' END
         AS loc_not_assigned_message
FROM tenants t LEFT JOIN aad a USING (organization_id_fk) LEFT JOIN loc l USING (organization_id_fk)
