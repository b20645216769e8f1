-- Repeated values of unique keys over distinct rows; NULLs never clash.
WITH keyed AS (
  SELECT 'person' AS table_name, 'email' AS key_columns, email AS key_value
    FROM (SELECT DISTINCT * FROM person) WHERE email IS NOT NULL
  UNION ALL SELECT 'department', 'department_name', department_name
    FROM (SELECT DISTINCT * FROM department) WHERE department_name IS NOT NULL
  UNION ALL SELECT 'department', 'manager_employee_id', CAST(manager_employee_id AS VARCHAR)
    FROM (SELECT DISTINCT * FROM department) WHERE manager_employee_id IS NOT NULL
  UNION ALL SELECT 'employee', 'personal_number', personal_number
    FROM (SELECT DISTINCT * FROM employee) WHERE personal_number IS NOT NULL
  UNION ALL SELECT 'course_layout_version', 'course_code,version_no', course_code || '|' || CAST(version_no AS VARCHAR)
    FROM (SELECT DISTINCT * FROM course_layout_version) WHERE course_code IS NOT NULL AND version_no IS NOT NULL
  UNION ALL SELECT 'teaching_activity', 'activity_name', activity_name
    FROM (SELECT DISTINCT * FROM teaching_activity) WHERE activity_name IS NOT NULL
  UNION ALL SELECT 'planned_activity', 'course_instance_id,activity_id', course_instance_id || '|' || CAST(activity_id AS VARCHAR)
    FROM (SELECT DISTINCT * FROM planned_activity) WHERE course_instance_id IS NOT NULL AND activity_id IS NOT NULL
  UNION ALL SELECT 'employee_salary_history', 'employee_id,version_no', CAST(employee_id AS VARCHAR) || '|' || CAST(version_no AS VARCHAR)
    FROM (SELECT DISTINCT * FROM employee_salary_history) WHERE employee_id IS NOT NULL AND version_no IS NOT NULL
  UNION ALL SELECT 'allocation', 'employee_id,course_instance_id,activity_id',
         CAST(employee_id AS VARCHAR) || '|' || course_instance_id || '|' || CAST(activity_id AS VARCHAR)
    FROM (SELECT DISTINCT * FROM allocation)
    WHERE employee_id IS NOT NULL AND course_instance_id IS NOT NULL AND activity_id IS NOT NULL)
SELECT table_name, key_columns, key_value, count(*) AS rows
FROM keyed GROUP BY ALL HAVING count(*) > 1
