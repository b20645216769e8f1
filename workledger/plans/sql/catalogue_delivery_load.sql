WITH early AS (
    SELECT * FROM course_instance WHERE study_year < 2024
), first_versions AS (
    SELECT min(layout_version_id) AS layout_version_id, course_code, version_no
    FROM course_layout_version
    WHERE (course_code, version_no) IN (SELECT (course_code, layout_version_no) FROM early)
    GROUP BY course_code, version_no
)
SELECT 'course_layout' AS table_name, course_code AS row_key
FROM course_layout WHERE course_code NOT IN (SELECT course_code FROM early) GROUP BY course_code
UNION ALL
SELECT 'course_layout_version', CAST(min(layout_version_id) AS VARCHAR)
FROM course_layout_version
WHERE (course_code, version_no) NOT IN (SELECT (course_code, version_no) FROM first_versions)
GROUP BY course_code, version_no
UNION ALL
SELECT 'course_instance', instance_id
FROM course_instance WHERE instance_id NOT IN (SELECT instance_id FROM early) GROUP BY instance_id
