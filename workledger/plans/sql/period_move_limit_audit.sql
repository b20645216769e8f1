-- Limit violations after 2024's P2 instances move to P1.
WITH a AS (SELECT DISTINCT * FROM allocation),
     ci AS (SELECT DISTINCT instance_id, course_code, layout_version_no, study_year,
                   CASE WHEN study_year = 2024 AND study_period = 'P2' THEN 'P1' ELSE study_period END AS study_period,
                   num_students
            FROM course_instance),
     counts AS (SELECT a.employee_id, ci.study_year, ci.study_period,
                       count(DISTINCT a.course_instance_id) AS n
                FROM a JOIN ci ON ci.instance_id = a.course_instance_id
                GROUP BY ALL)
SELECT * FROM counts
WHERE n > (SELECT min(max_instances_per_period) FROM allocation_rule)
