-- Departments whose manager is unknown or works in another department.
SELECT DISTINCT d.department_id, d.manager_employee_id,
       'manager ' || d.manager_employee_id || ' does not work in department ' || d.department_id AS reason
FROM department d
WHERE d.manager_employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employee e
                  WHERE e.employee_id = d.manager_employee_id AND e.department_id = d.department_id)
