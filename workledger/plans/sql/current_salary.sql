-- Latest salary version per employee.
WITH s AS (SELECT DISTINCT * FROM employee_salary_history),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY employee_id
                                             ORDER BY version_no DESC, salary_version_id DESC) AS rn,
                       count(*) OVER (PARTITION BY employee_id) AS versions
                FROM s)
SELECT employee_id, salary_version_id, version_no, salary_hour, versions
FROM ranked WHERE rn = 1
