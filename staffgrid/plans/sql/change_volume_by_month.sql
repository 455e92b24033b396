-- Change-log rows per tenant, month and type.
SELECT e.organization_id_fk, strftime(l.create_datetime, '%Y-%m') AS month, l.type_of_change,
       count(*) AS changes
FROM employee_change_log l LEFT JOIN employee e ON e.id = l.employee_id_fk
GROUP BY e.organization_id_fk, strftime(l.create_datetime, '%Y-%m'), l.type_of_change
