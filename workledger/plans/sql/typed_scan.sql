-- Every stored allocation row, repeats kept.
SELECT allocation_id, employee_id, course_instance_id, activity_id, salary_version_id,
       allocated_hours, entered_at
FROM allocation
