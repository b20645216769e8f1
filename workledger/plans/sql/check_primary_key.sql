-- Primary key values that are NULL or held by two or more distinct rows.
WITH keyed AS (
  SELECT 'allocation' AS table_name, CAST(allocation_id AS VARCHAR) AS key_value FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL SELECT 'planned_activity', CAST(planned_activity_id AS VARCHAR) FROM (SELECT DISTINCT * FROM planned_activity)
  UNION ALL SELECT 'course_instance', instance_id FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL SELECT 'course_layout', course_code FROM (SELECT DISTINCT * FROM course_layout)
  UNION ALL SELECT 'course_layout_version', CAST(layout_version_id AS VARCHAR) FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL SELECT 'person', personal_number FROM (SELECT DISTINCT * FROM person)
  UNION ALL SELECT 'employee', CAST(employee_id AS VARCHAR) FROM (SELECT DISTINCT * FROM employee)
  UNION ALL SELECT 'employee_salary_history', CAST(salary_version_id AS VARCHAR) FROM (SELECT DISTINCT * FROM employee_salary_history)
  UNION ALL SELECT 'department', CAST(department_id AS VARCHAR) FROM (SELECT DISTINCT * FROM department)
  UNION ALL SELECT 'teaching_activity', CAST(activity_id AS VARCHAR) FROM (SELECT DISTINCT * FROM teaching_activity)
  UNION ALL SELECT 'derived_activity_coeffs', CAST(activity_id AS VARCHAR) FROM (SELECT DISTINCT * FROM derived_activity_coeffs))
SELECT table_name, key_value, count(*) AS rows
FROM keyed GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
