-- Rows whose check condition is false (NULL passes), per table and check.
WITH clv AS (SELECT DISTINCT * FROM course_layout_version),
     ci AS (SELECT DISTINCT * FROM course_instance),
     counts AS (
  SELECT 'course_layout_version' AS table_name, 'hp_positive' AS check_name, count(*) FILTER (WHERE NOT (hp > 0)) AS failing_rows FROM clv
  UNION ALL SELECT 'course_layout_version', 'min_students_nonneg', count(*) FILTER (WHERE NOT (min_students >= 0)) FROM clv
  UNION ALL SELECT 'course_layout_version', 'max_not_below_min', count(*) FILTER (WHERE NOT (max_students >= min_students)) FROM clv
  UNION ALL SELECT 'course_instance', 'year_in_range', count(*) FILTER (WHERE NOT (study_year BETWEEN 2000 AND 2100)) FROM ci
  UNION ALL SELECT 'course_instance', 'students_nonneg', count(*) FILTER (WHERE NOT (num_students >= 0)) FROM ci
  UNION ALL SELECT 'teaching_activity', 'factor_positive', count(*) FILTER (WHERE NOT (factor > 0)) FROM (SELECT DISTINCT * FROM teaching_activity)
  UNION ALL SELECT 'planned_activity', 'hours_nonneg', count(*) FILTER (WHERE NOT (planned_hours >= 0)) FROM (SELECT DISTINCT * FROM planned_activity)
  UNION ALL SELECT 'employee_salary_history', 'salary_positive', count(*) FILTER (WHERE NOT (salary_hour > 0)) FROM (SELECT DISTINCT * FROM employee_salary_history)
  UNION ALL SELECT 'allocation', 'hours_nonneg', count(*) FILTER (WHERE NOT (allocated_hours >= 0)) FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL SELECT 'allocation_rule', 'limit_positive', count(*) FILTER (WHERE NOT (max_instances_per_period >= 1)) FROM (SELECT DISTINCT * FROM allocation_rule))
SELECT table_name, check_name, failing_rows FROM counts WHERE failing_rows > 0
