-- Instances held, allocated hours and cost per employee, study year and period.
WITH a AS (SELECT DISTINCT * FROM allocation),
     s AS (SELECT DISTINCT * FROM employee_salary_history),
     p AS (SELECT DISTINCT instance_id, study_year, study_period FROM course_instance)
SELECT a.employee_id, p.study_year, p.study_period,
       count(DISTINCT a.course_instance_id) AS instances,
       sum(a.allocated_hours)::DECIMAL(38,2) AS allocated_hours,
       sum(round(a.allocated_hours * s.salary_hour, 2)::DECIMAL(12,2))::DECIMAL(38,2) AS cost
FROM a
JOIN p ON p.instance_id = a.course_instance_id
LEFT JOIN s ON s.salary_version_id = a.salary_version_id
GROUP BY ALL
