-- Layout version and credits of each instance of course TH1000.
WITH ci AS (SELECT DISTINCT * FROM course_instance),
     cl AS (SELECT DISTINCT * FROM course_layout),
     clv AS (SELECT DISTINCT * FROM course_layout_version)
SELECT ci.instance_id, ci.course_code, ci.layout_version_no, ci.study_period, ci.study_year, clv.hp
FROM ci
JOIN cl ON cl.course_code = ci.course_code
JOIN clv ON clv.course_code = ci.course_code AND clv.version_no = ci.layout_version_no
WHERE ci.course_code = 'TH1000'
ORDER BY ci.study_year, ci.study_period
