-- Text values longer than the declared maximum, in characters.
WITH counts AS (
  SELECT 'person' AS table_name, 'personal_number' AS column_name, count(*) FILTER (WHERE length(personal_number) > 32) AS over_long_rows FROM (SELECT DISTINCT * FROM person)
  UNION ALL SELECT 'employee', 'personal_number', count(*) FILTER (WHERE length(personal_number) > 32) FROM (SELECT DISTINCT * FROM employee)
  UNION ALL SELECT 'employee', 'job_title', count(*) FILTER (WHERE length(job_title) > 80) FROM (SELECT DISTINCT * FROM employee)
  UNION ALL SELECT 'course_layout', 'course_code', count(*) FILTER (WHERE length(course_code) > 16) FROM (SELECT DISTINCT * FROM course_layout)
  UNION ALL SELECT 'course_layout_version', 'course_code', count(*) FILTER (WHERE length(course_code) > 16) FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL SELECT 'course_instance', 'instance_id', count(*) FILTER (WHERE length(instance_id) > 32) FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL SELECT 'course_instance', 'course_code', count(*) FILTER (WHERE length(course_code) > 16) FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL SELECT 'course_instance', 'study_period', count(*) FILTER (WHERE length(study_period) > 2) FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL SELECT 'planned_activity', 'course_instance_id', count(*) FILTER (WHERE length(course_instance_id) > 32) FROM (SELECT DISTINCT * FROM planned_activity)
  UNION ALL SELECT 'allocation', 'course_instance_id', count(*) FILTER (WHERE length(course_instance_id) > 32) FROM (SELECT DISTINCT * FROM allocation))
SELECT table_name, column_name, over_long_rows FROM counts WHERE over_long_rows > 0
