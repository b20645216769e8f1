-- Allocated hours, staff and instances per department, study year and period.
WITH a AS (SELECT DISTINCT * FROM allocation),
     e AS (SELECT DISTINCT * FROM employee),
     d AS (SELECT DISTINCT * FROM department),
     p AS (SELECT DISTINCT instance_id, study_year, study_period FROM course_instance)
SELECT e.department_id, p.study_year, p.study_period,
       count(DISTINCT a.employee_id) AS employees,
       count(DISTINCT a.course_instance_id) AS instances,
       sum(a.allocated_hours)::DECIMAL(38,2) AS allocated_hours
FROM a
JOIN p ON p.instance_id = a.course_instance_id
JOIN e ON e.employee_id = a.employee_id
WHERE e.department_id IN (SELECT department_id FROM d)
GROUP BY ALL
