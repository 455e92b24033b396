-- Live active employees whose probation ends within 90 days of 2026-01-01.
SELECT id, organization_id_fk, emp_no, upper(fname || ' ' || coalesce(mname, '') || ' ' || lname) AS name,
       probation_period_end_date,
       CAST(date_diff('day', DATE '2026-01-01', probation_period_end_date) AS INTEGER) AS days_left
FROM employee
WHERE is_deleted = 'N' AND status = 1
  AND probation_period_end_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-01'
