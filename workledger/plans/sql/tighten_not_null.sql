-- Whether manager and supervisor columns can become mandatory.
SELECT 'department' AS table_name, 'manager_employee_id' AS column_name,
       count(*) FILTER (WHERE manager_employee_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE manager_employee_id IS NULL) = 0 AS accepted
FROM (SELECT DISTINCT * FROM department)
UNION ALL
SELECT 'employee', 'supervisor_id', count(*) FILTER (WHERE supervisor_id IS NULL),
       count(*) FILTER (WHERE supervisor_id IS NULL) = 0
FROM (SELECT DISTINCT * FROM employee)
