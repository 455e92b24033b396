-- Status 1-4 employees, deleted included, lacking an Aadhaar number or a posting location.
SELECT organization_id_fk, id, emp_no, status,
       aadhaar_no IS NULL OR aadhaar_no = '' AS missing_aadhaar,
       posting_location IS NULL OR posting_location IN ('', ' ') AS missing_posting
FROM employee
WHERE status IN (1, 2, 3, 4)
  AND (aadhaar_no IS NULL OR aadhaar_no = '' OR posting_location IS NULL OR posting_location IN ('', ' '))
