-- New salary versions, 10.00 above the latest, for department 1's employees.
WITH s AS (SELECT DISTINCT * FROM employee_salary_history),
     staff AS (SELECT DISTINCT employee_id FROM employee WHERE department_id = 1),
     latest AS (SELECT s.*, row_number() OVER (PARTITION BY s.employee_id
                                               ORDER BY version_no DESC, salary_version_id DESC) AS rn
                FROM s JOIN staff ON staff.employee_id = s.employee_id)
SELECT (SELECT max(salary_version_id) FROM s) + row_number() OVER (ORDER BY employee_id) AS salary_version_id,
       employee_id, version_no + 1 AS version_no, (salary_hour + 10.00)::DECIMAL(10,2) AS salary_hour
FROM latest WHERE rn = 1
