-- Department 1's employees: deleted unless an allocation names them or their salary versions.
WITH req AS (SELECT DISTINCT employee_id FROM employee WHERE department_id = 1),
     a AS (SELECT DISTINCT * FROM allocation),
     s AS (SELECT DISTINCT * FROM employee_salary_history),
     blocks AS (
       SELECT req.employee_id, a.allocation_id FROM req JOIN a ON a.employee_id = req.employee_id
       UNION
       SELECT req.employee_id, a.allocation_id FROM req
       JOIN s ON s.employee_id = req.employee_id
       JOIN a ON a.salary_version_id = s.salary_version_id),
     counted AS (SELECT employee_id, count(*) AS n FROM blocks GROUP BY employee_id)
SELECT req.employee_id, counted.n IS NULL AS deleted, coalesce(counted.n, 0) AS blocking_allocations
FROM req LEFT JOIN counted ON counted.employee_id = req.employee_id
