-- Activation and deactivation counts, reactivations and the last status change per employee.
WITH s AS (
  SELECT employee_id_fk, id, create_datetime, type_of_change,
         lag(type_of_change) OVER (PARTITION BY employee_id_fk ORDER BY create_datetime, id) AS prev,
         row_number() OVER (PARTITION BY employee_id_fk ORDER BY create_datetime DESC, id DESC) AS rn_last
  FROM employee_change_log WHERE type_of_change IN ('ACTIVATE_EMPLOYMENT', 'DEACTIVATE_EMPLOYMENT'))
SELECT employee_id_fk,
       count(*) FILTER (WHERE type_of_change = 'ACTIVATE_EMPLOYMENT') AS activations,
       count(*) FILTER (WHERE type_of_change = 'DEACTIVATE_EMPLOYMENT') AS deactivations,
       count(*) FILTER (WHERE type_of_change = 'ACTIVATE_EMPLOYMENT' AND prev = 'DEACTIVATE_EMPLOYMENT') AS reactivations,
       max(create_datetime) FILTER (WHERE rn_last = 1) AS last_change,
       max(type_of_change) FILTER (WHERE rn_last = 1) AS last_type
FROM s GROUP BY employee_id_fk
