-- Every live employee's timetable row, or that none exists.
WITH cand AS (
  SELECT e.id, t.shift_code, t.shift_name, t.in_time, t.out_time, t.in_grace_time, t.weekly_off_day,
         t.office_hours, t.create_datetime, t.update_datetime,
         row_number() OVER (PARTITION BY e.id ORDER BY t.create_datetime NULLS FIRST, t.in_grace_time NULLS FIRST,
                                                       t.shift_code NULLS FIRST) AS rn
  FROM employee e JOIN organization_time_table t
    ON t.organization_id_fk = e.organization_id_fk AND lower(t.shift_code) = lower(e.shift)
  WHERE e.is_deleted = 'N')
SELECT e.id, e.organization_id_fk, e.emp_no,
       CASE WHEN c.id IS NULL THEN 'Shift details not found' ELSE 'found' END AS outcome,
       c.shift_code, c.shift_name, c.in_time, c.out_time, c.in_grace_time, c.weekly_off_day, c.office_hours,
       strftime(c.create_datetime, '%Y-%m-%d %H:%M:%S') AS create_datetime,
       strftime(c.update_datetime, '%Y-%m-%d %H:%M:%S') AS update_datetime
FROM employee e LEFT JOIN cand c ON c.id = e.id AND c.rn = 1
WHERE e.is_deleted = 'N'
