-- Staffing cost per course and study year over all its instances.
WITH a AS (SELECT DISTINCT * FROM allocation),
     s AS (SELECT DISTINCT * FROM employee_salary_history),
     t AS (SELECT DISTINCT instance_id, course_code, study_year FROM course_instance),
     cost AS (SELECT a.course_instance_id, round(a.allocated_hours * s.salary_hour, 2)::DECIMAL(12,2) AS cost
              FROM a JOIN s ON s.salary_version_id = a.salary_version_id)
SELECT t.course_code, t.study_year, count(DISTINCT t.instance_id) AS instances,
       sum(cost.cost)::DECIMAL(38,2) AS total_cost
FROM cost JOIN t ON t.instance_id = cost.course_instance_id
GROUP BY ALL
