-- Joiners and leavers of live employees per tenant and month.
WITH ev AS (
  SELECT organization_id_fk, strftime(date_of_joining, '%Y-%m') AS month, 1 AS j, 0 AS l
  FROM employee WHERE is_deleted = 'N' AND date_of_joining IS NOT NULL
  UNION ALL
  SELECT organization_id_fk, strftime(date_of_leaving, '%Y-%m'), 0, 1
  FROM employee WHERE is_deleted = 'N' AND date_of_leaving IS NOT NULL)
SELECT organization_id_fk, month, CAST(sum(j) AS BIGINT) AS joiners, CAST(sum(l) AS BIGINT) AS leavers
FROM ev GROUP BY organization_id_fk, month
