-- NULL counts of mandatory columns over distinct rows.
WITH counts AS (
  SELECT 'allocation' AS table_name, 'allocation_id' AS column_name, count(*) FILTER (WHERE "allocation_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL
  SELECT 'allocation' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE "employee_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL
  SELECT 'allocation' AS table_name, 'course_instance_id' AS column_name, count(*) FILTER (WHERE "course_instance_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL
  SELECT 'allocation' AS table_name, 'activity_id' AS column_name, count(*) FILTER (WHERE "activity_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL
  SELECT 'allocation' AS table_name, 'salary_version_id' AS column_name, count(*) FILTER (WHERE "salary_version_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL
  SELECT 'allocation' AS table_name, 'allocated_hours' AS column_name, count(*) FILTER (WHERE "allocated_hours" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL
  SELECT 'allocation' AS table_name, 'entered_at' AS column_name, count(*) FILTER (WHERE "entered_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation)
  UNION ALL
  SELECT 'planned_activity' AS table_name, 'planned_activity_id' AS column_name, count(*) FILTER (WHERE "planned_activity_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM planned_activity)
  UNION ALL
  SELECT 'planned_activity' AS table_name, 'course_instance_id' AS column_name, count(*) FILTER (WHERE "course_instance_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM planned_activity)
  UNION ALL
  SELECT 'planned_activity' AS table_name, 'activity_id' AS column_name, count(*) FILTER (WHERE "activity_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM planned_activity)
  UNION ALL
  SELECT 'planned_activity' AS table_name, 'planned_hours' AS column_name, count(*) FILTER (WHERE "planned_hours" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM planned_activity)
  UNION ALL
  SELECT 'course_instance' AS table_name, 'instance_id' AS column_name, count(*) FILTER (WHERE "instance_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL
  SELECT 'course_instance' AS table_name, 'course_code' AS column_name, count(*) FILTER (WHERE "course_code" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL
  SELECT 'course_instance' AS table_name, 'layout_version_no' AS column_name, count(*) FILTER (WHERE "layout_version_no" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL
  SELECT 'course_instance' AS table_name, 'study_year' AS column_name, count(*) FILTER (WHERE "study_year" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL
  SELECT 'course_instance' AS table_name, 'study_period' AS column_name, count(*) FILTER (WHERE "study_period" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL
  SELECT 'course_instance' AS table_name, 'num_students' AS column_name, count(*) FILTER (WHERE "num_students" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_instance)
  UNION ALL
  SELECT 'course_layout' AS table_name, 'course_code' AS column_name, count(*) FILTER (WHERE "course_code" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout)
  UNION ALL
  SELECT 'course_layout' AS table_name, 'course_name' AS column_name, count(*) FILTER (WHERE "course_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout)
  UNION ALL
  SELECT 'course_layout_version' AS table_name, 'layout_version_id' AS column_name, count(*) FILTER (WHERE "layout_version_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL
  SELECT 'course_layout_version' AS table_name, 'course_code' AS column_name, count(*) FILTER (WHERE "course_code" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL
  SELECT 'course_layout_version' AS table_name, 'version_no' AS column_name, count(*) FILTER (WHERE "version_no" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL
  SELECT 'course_layout_version' AS table_name, 'hp' AS column_name, count(*) FILTER (WHERE "hp" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL
  SELECT 'course_layout_version' AS table_name, 'min_students' AS column_name, count(*) FILTER (WHERE "min_students" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL
  SELECT 'course_layout_version' AS table_name, 'max_students' AS column_name, count(*) FILTER (WHERE "max_students" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM course_layout_version)
  UNION ALL
  SELECT 'person' AS table_name, 'personal_number' AS column_name, count(*) FILTER (WHERE "personal_number" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM person)
  UNION ALL
  SELECT 'person' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE "first_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM person)
  UNION ALL
  SELECT 'person' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE "last_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM person)
  UNION ALL
  SELECT 'person' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE "email" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM person)
  UNION ALL
  SELECT 'person' AS table_name, 'phone_number' AS column_name, count(*) FILTER (WHERE "phone_number" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM person)
  UNION ALL
  SELECT 'person' AS table_name, 'address' AS column_name, count(*) FILTER (WHERE "address" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM person)
  UNION ALL
  SELECT 'employee' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE "employee_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee)
  UNION ALL
  SELECT 'employee' AS table_name, 'personal_number' AS column_name, count(*) FILTER (WHERE "personal_number" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee)
  UNION ALL
  SELECT 'employee' AS table_name, 'department_id' AS column_name, count(*) FILTER (WHERE "department_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee)
  UNION ALL
  SELECT 'employee' AS table_name, 'job_title' AS column_name, count(*) FILTER (WHERE "job_title" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee)
  UNION ALL
  SELECT 'employee' AS table_name, 'skill_set' AS column_name, count(*) FILTER (WHERE "skill_set" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee)
  UNION ALL
  SELECT 'employee_salary_history' AS table_name, 'salary_version_id' AS column_name, count(*) FILTER (WHERE "salary_version_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee_salary_history)
  UNION ALL
  SELECT 'employee_salary_history' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE "employee_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee_salary_history)
  UNION ALL
  SELECT 'employee_salary_history' AS table_name, 'version_no' AS column_name, count(*) FILTER (WHERE "version_no" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee_salary_history)
  UNION ALL
  SELECT 'employee_salary_history' AS table_name, 'salary_hour' AS column_name, count(*) FILTER (WHERE "salary_hour" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM employee_salary_history)
  UNION ALL
  SELECT 'department' AS table_name, 'department_id' AS column_name, count(*) FILTER (WHERE "department_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM department)
  UNION ALL
  SELECT 'department' AS table_name, 'department_name' AS column_name, count(*) FILTER (WHERE "department_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM department)
  UNION ALL
  SELECT 'teaching_activity' AS table_name, 'activity_id' AS column_name, count(*) FILTER (WHERE "activity_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM teaching_activity)
  UNION ALL
  SELECT 'teaching_activity' AS table_name, 'activity_name' AS column_name, count(*) FILTER (WHERE "activity_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM teaching_activity)
  UNION ALL
  SELECT 'teaching_activity' AS table_name, 'factor' AS column_name, count(*) FILTER (WHERE "factor" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM teaching_activity)
  UNION ALL
  SELECT 'derived_activity_coeffs' AS table_name, 'activity_id' AS column_name, count(*) FILTER (WHERE "activity_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM derived_activity_coeffs)
  UNION ALL
  SELECT 'derived_activity_coeffs' AS table_name, 'const' AS column_name, count(*) FILTER (WHERE "const" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM derived_activity_coeffs)
  UNION ALL
  SELECT 'derived_activity_coeffs' AS table_name, 'hp_coeff' AS column_name, count(*) FILTER (WHERE "hp_coeff" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM derived_activity_coeffs)
  UNION ALL
  SELECT 'derived_activity_coeffs' AS table_name, 'students_coeff' AS column_name, count(*) FILTER (WHERE "students_coeff" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM derived_activity_coeffs)
  UNION ALL
  SELECT 'allocation_rule' AS table_name, 'max_instances_per_period' AS column_name, count(*) FILTER (WHERE "max_instances_per_period" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM allocation_rule))
SELECT table_name, column_name, null_rows FROM counts WHERE null_rows > 0
