-- Instances, year span and credits per course and pinned layout version.
WITH ci AS (SELECT DISTINCT * FROM course_instance),
     clv AS (SELECT DISTINCT * FROM course_layout_version),
     v AS (SELECT course_code, version_no, count(*) AS matches, min(hp) AS hp
           FROM clv GROUP BY ALL)
SELECT ci.course_code, ci.layout_version_no, count(DISTINCT ci.instance_id) AS instances,
       min(ci.study_year) AS first_year, max(ci.study_year) AS last_year,
       CASE WHEN any_value(v.matches) = 1 THEN any_value(v.hp) END AS hp
FROM ci LEFT JOIN v ON v.course_code = ci.course_code AND v.version_no = ci.layout_version_no
GROUP BY ci.course_code, ci.layout_version_no
