-- Remaining leave per leave-master row and an overdrawn flag.
SELECT employee_id_fk, organization_id_fk, year,
       CAST(cl_this_year - cl_taken AS DECIMAL(6,1)) AS cl_remaining,
       CAST(el_this_year - el_taken AS DECIMAL(6,1)) AS el_remaining,
       CAST(sl_this_year - sl_taken AS DECIMAL(6,1)) AS sl_remaining,
       CAST(lta_this_year - lta_taken AS DECIMAL(6,1)) AS lta_remaining,
       coalesce(cl_this_year - cl_taken < 0, false) OR coalesce(el_this_year - el_taken < 0, false)
         OR coalesce(sl_this_year - sl_taken < 0, false) OR coalesce(lta_this_year - lta_taken < 0, false) AS overdrawn
FROM employee_leave_master
