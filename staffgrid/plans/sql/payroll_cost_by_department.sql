WITH pay AS (
    SELECT employee_id_fk, annual_salary FROM employee_payscale
    WHERE is_deleted = 'N' AND effective_from <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY employee_id_fk ORDER BY effective_from DESC, id DESC) = 1
), band AS (
    SELECT * FROM organization_master_level
    QUALIFY row_number() OVER (PARTITION BY organization_id_fk, level_code
                               ORDER BY min_salary, max_salary NULLS LAST) = 1
), department AS (
    SELECT code, value FROM organization_master_department QUALIFY row_number() OVER (PARTITION BY code ORDER BY id) = 1
)
SELECT e.organization_id_fk, e.department_code, any_value(d.value) AS department_name, count(*) AS headcount,
       count(p.annual_salary) AS paid_count, CAST(sum(p.annual_salary) AS DECIMAL(22, 2)) AS annual_cost,
       count(*) FILTER (p.annual_salary < b.min_salary) AS below_band,
       count(*) FILTER (p.annual_salary > b.max_salary) AS above_band
FROM employee e
LEFT JOIN pay p ON p.employee_id_fk = e.id
LEFT JOIN band b ON b.organization_id_fk = e.organization_id_fk AND b.level_code = e.level_code
LEFT JOIN department d ON d.code = e.department_code
WHERE e.is_deleted = 'N' AND e.status IN (1, 2)
GROUP BY e.organization_id_fk, e.department_code
