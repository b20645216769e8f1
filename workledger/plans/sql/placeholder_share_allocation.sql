-- Allocations of 35% of planned hours x factor to employee 1 for 2026 P4 instances.
WITH pa AS (SELECT DISTINCT * FROM planned_activity),
     ta AS (SELECT DISTINCT * FROM teaching_activity),
     ver AS (SELECT salary_version_id FROM (SELECT DISTINCT * FROM employee_salary_history)
             WHERE employee_id = 1 ORDER BY version_no DESC, salary_version_id DESC LIMIT 1)
SELECT CAST(1 AS BIGINT) AS employee_id, pa.course_instance_id, pa.activity_id,
       (SELECT salary_version_id FROM ver) AS salary_version_id,
       round(pa.planned_hours * ta.factor * 0.35, 2)::DECIMAL(10,2) AS allocated_hours
FROM pa JOIN ta ON ta.activity_id = pa.activity_id
WHERE NOT coalesce(ta.is_derived, false)
  AND pa.course_instance_id IN (SELECT instance_id FROM course_instance
                                WHERE study_year = 2026 AND study_period = 'P4')
