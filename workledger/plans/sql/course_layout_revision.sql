-- A new TH1000 layout version with 22.5 credits.
WITH v AS (SELECT DISTINCT * FROM course_layout_version),
     latest AS (SELECT * FROM v WHERE course_code = 'TH1000'
                ORDER BY version_no DESC, layout_version_id DESC LIMIT 1)
SELECT (SELECT max(layout_version_id) FROM v) + 1 AS layout_version_id, course_code,
       version_no + 1 AS version_no, 22.5::DECIMAL(4,1) AS hp, min_students, max_students
FROM latest
