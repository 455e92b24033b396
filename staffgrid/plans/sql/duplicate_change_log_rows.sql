-- Log rows repeating the previous row of the same content within five seconds.
WITH o AS (
  SELECT id, employee_id_fk, create_datetime,
         lag(create_datetime) OVER w AS prev_ts,
         row_number() OVER w AS rn
  FROM employee_change_log
  WINDOW w AS (PARTITION BY employee_id_fk, type_of_change, reason_of_change, change_details, created_by
               ORDER BY create_datetime, id)),
f AS (SELECT *, prev_ts IS NOT NULL AND date_diff('microsecond', prev_ts, create_datetime) <= 5000000 AS rep FROM o)
SELECT id, employee_id_fk, first_id, seconds_after FROM (
  SELECT f.id, f.employee_id_fk, f.rep,
         CAST(floor(date_diff('microsecond', f.prev_ts, f.create_datetime) / 1000000) AS BIGINT) AS seconds_after,
         last_value(CASE WHEN NOT f.rep THEN f.id END IGNORE NULLS) OVER (
           PARTITION BY l.employee_id_fk, l.type_of_change, l.reason_of_change, l.change_details, l.created_by
           ORDER BY f.create_datetime, f.id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_id
  FROM f JOIN employee_change_log l USING (id)) WHERE rep
