-- Every instance, with 2024's P2 instances moved to P1.
SELECT DISTINCT instance_id, course_code, layout_version_no, study_year,
       CASE WHEN study_year = 2024 AND study_period = 'P2' THEN 'P1' ELSE study_period END AS study_period,
       num_students
FROM course_instance
