-- Surrogate layout version id per instance pin when exactly one version matches.
WITH pins AS (SELECT DISTINCT instance_id, course_code, layout_version_no FROM course_instance),
     clv AS (SELECT DISTINCT * FROM course_layout_version),
     v AS (SELECT course_code, version_no, count(*) AS matches, min(layout_version_id) AS id
           FROM clv GROUP BY ALL)
SELECT pins.instance_id, pins.course_code, pins.layout_version_no,
       CASE WHEN v.matches = 1 THEN v.id END AS layout_version_id,
       coalesce(v.matches, 0) AS matches
FROM pins LEFT JOIN v ON v.course_code = pins.course_code AND v.version_no = pins.layout_version_no
