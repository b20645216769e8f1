-- One allocation per (employee, instance, activity): the smallest id wins.
WITH a AS (SELECT DISTINCT * FROM allocation),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY employee_id, course_instance_id, activity_id
                                             ORDER BY allocation_id) AS rn FROM a)
SELECT allocation_id, employee_id, course_instance_id, activity_id, salary_version_id,
       allocated_hours, entered_at
FROM ranked WHERE rn = 1
