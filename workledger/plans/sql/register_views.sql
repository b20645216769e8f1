-- Row counts of the six views.
WITH pa AS (SELECT DISTINCT * FROM planned_activity),
     ta AS (SELECT DISTINCT * FROM teaching_activity),
     ci AS (SELECT DISTINCT * FROM course_instance),
     cl AS (SELECT DISTINCT * FROM course_layout),
     clv AS (SELECT DISTINCT * FROM course_layout_version),
     dc AS (SELECT DISTINCT * FROM derived_activity_coeffs),
     a AS (SELECT DISTINCT * FROM allocation),
     s AS (SELECT DISTINCT * FROM employee_salary_history),
     e AS (SELECT DISTINCT * FROM employee),
     d AS (SELECT DISTINCT * FROM department),
     header AS (SELECT ci.* FROM ci JOIN cl ON cl.course_code = ci.course_code
                JOIN clv ON clv.course_code = ci.course_code AND clv.version_no = ci.layout_version_no),
     hours AS (SELECT pa.course_instance_id FROM pa JOIN ta ON ta.activity_id = pa.activity_id
               WHERE NOT coalesce(ta.is_derived, false)
               UNION ALL
               SELECT ci.instance_id FROM ci
               JOIN clv ON clv.course_code = ci.course_code AND clv.version_no = ci.layout_version_no
               JOIN ta ON coalesce(ta.is_derived, false) JOIN dc ON dc.activity_id = ta.activity_id),
     cost AS (SELECT a.* FROM a JOIN s ON s.salary_version_id = a.salary_version_id)
SELECT 'course_instance_header' AS view_name, (SELECT count(*) FROM header) AS row_count
UNION ALL SELECT 'activity_hours', (SELECT count(*) FROM hours)
UNION ALL SELECT 'course_instance_total_hours',
  (SELECT count(*) FROM (SELECT DISTINCT header.instance_id, header.course_code, cl.course_name,
                                header.study_year, header.study_period
                         FROM header JOIN cl ON cl.course_code = header.course_code
                         WHERE header.instance_id IN (SELECT course_instance_id FROM hours)))
UNION ALL SELECT 'allocation_cost', (SELECT count(*) FROM cost)
UNION ALL SELECT 'course_instance_cost',
  (SELECT count(DISTINCT ci.instance_id) FROM ci WHERE ci.instance_id IN (SELECT course_instance_id FROM cost))
UNION ALL SELECT 'department_cost_by_period',
  (SELECT count(*) FROM (SELECT DISTINCT d.department_id, d.department_name, ci.study_year, ci.study_period
                         FROM cost JOIN e ON e.employee_id = cost.employee_id
                         JOIN d ON d.department_id = e.department_id
                         JOIN ci ON ci.instance_id = cost.course_instance_id))
