-- Allocations priced at a salary version owned by another employee.
WITH a AS (SELECT DISTINCT * FROM allocation),
     s AS (SELECT DISTINCT * FROM employee_salary_history)
SELECT a.allocation_id, a.employee_id, a.salary_version_id, s.employee_id AS version_owner
FROM a JOIN s ON s.salary_version_id = a.salary_version_id
WHERE s.employee_id <> a.employee_id
