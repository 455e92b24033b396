-- Nearest-rank tenure percentiles per tenant, from ranks.
WITH t AS (
  SELECT organization_id_fk, CAST(date_diff('day', date_of_joining, DATE '2026-01-01') AS INTEGER) AS d
  FROM employee WHERE is_deleted = 'N' AND status = 1 AND date_of_joining IS NOT NULL),
r AS (SELECT organization_id_fk, d, row_number() OVER (PARTITION BY organization_id_fk ORDER BY d) AS rk,
             count(*) OVER (PARTITION BY organization_id_fk) AS n FROM t)
SELECT organization_id_fk, max(n) AS employees,
       CAST(min(d) FILTER (WHERE rk >= ceil(0.5 * n)) AS INTEGER) AS p50_days,
       CAST(min(d) FILTER (WHERE rk >= ceil(0.9 * n)) AS INTEGER) AS p90_days,
       max(d) AS max_days
FROM r GROUP BY organization_id_fk
