-- Change log joined to each row's employee, newest first.
SELECT l.id, l.employee_id_fk, e.organization_id_fk, e.emp_no,
       upper(e.fname || ' ' || coalesce(e.mname, '') || ' ' || e.lname) AS name, l.type_of_change,
       l.reason_of_change, l.change_details, l.created_by,
       strftime(l.create_datetime, '%Y-%m-%d %H:%M:%S') AS create_datetime
FROM employee_change_log l JOIN employee e ON e.id = l.employee_id_fk
ORDER BY l.create_datetime DESC, l.id DESC
