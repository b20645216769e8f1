-- Stored, distinct and repeated row counts per table.
WITH counts AS (
  SELECT 'allocation' AS table_name, (SELECT count(*) FROM allocation) AS stored_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM allocation)) AS distinct_rows
  UNION ALL SELECT 'planned_activity', (SELECT count(*) FROM planned_activity), (SELECT count(*) FROM (SELECT DISTINCT * FROM planned_activity))
  UNION ALL SELECT 'course_instance', (SELECT count(*) FROM course_instance), (SELECT count(*) FROM (SELECT DISTINCT * FROM course_instance))
  UNION ALL SELECT 'course_layout', (SELECT count(*) FROM course_layout), (SELECT count(*) FROM (SELECT DISTINCT * FROM course_layout))
  UNION ALL SELECT 'course_layout_version', (SELECT count(*) FROM course_layout_version), (SELECT count(*) FROM (SELECT DISTINCT * FROM course_layout_version))
  UNION ALL SELECT 'person', (SELECT count(*) FROM person), (SELECT count(*) FROM (SELECT DISTINCT * FROM person))
  UNION ALL SELECT 'employee', (SELECT count(*) FROM employee), (SELECT count(*) FROM (SELECT DISTINCT * FROM employee))
  UNION ALL SELECT 'employee_salary_history', (SELECT count(*) FROM employee_salary_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_salary_history))
  UNION ALL SELECT 'department', (SELECT count(*) FROM department), (SELECT count(*) FROM (SELECT DISTINCT * FROM department))
  UNION ALL SELECT 'teaching_activity', (SELECT count(*) FROM teaching_activity), (SELECT count(*) FROM (SELECT DISTINCT * FROM teaching_activity))
  UNION ALL SELECT 'derived_activity_coeffs', (SELECT count(*) FROM derived_activity_coeffs), (SELECT count(*) FROM (SELECT DISTINCT * FROM derived_activity_coeffs))
  UNION ALL SELECT 'allocation_rule', (SELECT count(*) FROM allocation_rule), (SELECT count(*) FROM (SELECT DISTINCT * FROM allocation_rule)))
SELECT table_name, stored_rows, distinct_rows, stored_rows - distinct_rows AS repeated_rows FROM counts
