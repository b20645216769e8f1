-- Distinct child rows whose non-NULL reference has no parent, per reference.
WITH e AS (SELECT DISTINCT * FROM employee),
     d AS (SELECT DISTINCT * FROM department),
     clv AS (SELECT DISTINCT * FROM course_layout_version),
     ci AS (SELECT DISTINCT * FROM course_instance),
     pa AS (SELECT DISTINCT * FROM planned_activity),
     a AS (SELECT DISTINCT * FROM allocation),
     s AS (SELECT DISTINCT * FROM employee_salary_history),
     dc AS (SELECT DISTINCT * FROM derived_activity_coeffs),
     counts AS (
  SELECT 'employee' AS child_table, 'personal_number' AS child_columns, count(*) AS orphan_rows FROM e
    WHERE personal_number IS NOT NULL AND personal_number NOT IN (SELECT personal_number FROM person WHERE personal_number IS NOT NULL)
  UNION ALL SELECT 'employee', 'department_id', count(*) FROM e
    WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM department WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'employee', 'supervisor_id', count(*) FROM e
    WHERE supervisor_id IS NOT NULL AND supervisor_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'department', 'manager_employee_id', count(*) FROM d
    WHERE manager_employee_id IS NOT NULL AND manager_employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'course_layout_version', 'course_code', count(*) FROM clv
    WHERE course_code IS NOT NULL AND course_code NOT IN (SELECT course_code FROM course_layout WHERE course_code IS NOT NULL)
  UNION ALL SELECT 'course_instance', 'course_code', count(*) FROM ci
    WHERE course_code IS NOT NULL AND course_code NOT IN (SELECT course_code FROM course_layout WHERE course_code IS NOT NULL)
  UNION ALL SELECT 'course_instance', 'course_code,layout_version_no', count(*) FROM ci
    WHERE course_code IS NOT NULL AND layout_version_no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM course_layout_version v
                      WHERE v.course_code = ci.course_code AND v.version_no = ci.layout_version_no)
  UNION ALL SELECT 'course_instance', 'study_period', count(*) FROM ci
    WHERE study_period IS NOT NULL AND study_period NOT IN ('P1', 'P2', 'P3', 'P4')
  UNION ALL SELECT 'derived_activity_coeffs', 'activity_id', count(*) FROM dc
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM teaching_activity WHERE activity_id IS NOT NULL)
  UNION ALL SELECT 'planned_activity', 'activity_id', count(*) FROM pa
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM teaching_activity WHERE activity_id IS NOT NULL)
  UNION ALL SELECT 'allocation', 'activity_id', count(*) FROM a
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM teaching_activity WHERE activity_id IS NOT NULL)
  UNION ALL SELECT 'planned_activity', 'course_instance_id', count(*) FROM pa
    WHERE course_instance_id IS NOT NULL AND course_instance_id NOT IN (SELECT instance_id FROM course_instance WHERE instance_id IS NOT NULL)
  UNION ALL SELECT 'allocation', 'course_instance_id', count(*) FROM a
    WHERE course_instance_id IS NOT NULL AND course_instance_id NOT IN (SELECT instance_id FROM course_instance WHERE instance_id IS NOT NULL)
  UNION ALL SELECT 'employee_salary_history', 'employee_id', count(*) FROM s
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'allocation', 'employee_id', count(*) FROM a
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'allocation', 'salary_version_id', count(*) FROM a
    WHERE salary_version_id IS NOT NULL AND salary_version_id NOT IN (SELECT salary_version_id FROM employee_salary_history WHERE salary_version_id IS NOT NULL))
SELECT child_table, child_columns, orphan_rows FROM counts WHERE orphan_rows > 0
