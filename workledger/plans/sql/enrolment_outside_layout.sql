-- Header rows whose enrolment lies outside the pinned version's bounds.
WITH ci AS (SELECT DISTINCT * FROM course_instance),
     cl AS (SELECT DISTINCT * FROM course_layout),
     clv AS (SELECT DISTINCT * FROM course_layout_version)
SELECT ci.instance_id, ci.course_code, ci.layout_version_no, ci.num_students,
       clv.min_students, clv.max_students
FROM ci
JOIN cl ON cl.course_code = ci.course_code
JOIN clv ON clv.course_code = ci.course_code AND clv.version_no = ci.layout_version_no
WHERE ci.num_students < clv.min_students OR ci.num_students > clv.max_students
