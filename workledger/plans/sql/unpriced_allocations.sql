-- Allocations whose salary version is missing or unknown.
WITH a AS (SELECT DISTINCT * FROM allocation)
SELECT allocation_id, employee_id, salary_version_id,
       CASE WHEN salary_version_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM a
WHERE salary_version_id IS NULL
   OR salary_version_id NOT IN (SELECT salary_version_id FROM employee_salary_history)
