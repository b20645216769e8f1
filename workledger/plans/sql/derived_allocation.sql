-- Formula hours of derived activities allocated to employee 1 for 2026 P4 instances.
WITH ci AS (SELECT DISTINCT * FROM course_instance),
     clv AS (SELECT DISTINCT * FROM course_layout_version),
     ta AS (SELECT DISTINCT * FROM teaching_activity),
     dc AS (SELECT DISTINCT * FROM derived_activity_coeffs),
     ver AS (SELECT salary_version_id FROM (SELECT DISTINCT * FROM employee_salary_history)
             WHERE employee_id = 1 ORDER BY version_no DESC, salary_version_id DESC LIMIT 1)
SELECT CAST(1 AS BIGINT) AS employee_id, ci.instance_id AS course_instance_id, ta.activity_id,
       (SELECT salary_version_id FROM ver) AS salary_version_id,
       round(dc.const + dc.hp_coeff * clv.hp + dc.students_coeff * ci.num_students, 2)::DECIMAL(10,2) AS allocated_hours
FROM ci
JOIN clv ON clv.course_code = ci.course_code AND clv.version_no = ci.layout_version_no
JOIN ta ON coalesce(ta.is_derived, false)
JOIN dc ON dc.activity_id = ta.activity_id
WHERE ci.instance_id IN (SELECT instance_id FROM course_instance
                         WHERE study_year = 2026 AND study_period = 'P4')
