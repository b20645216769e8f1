-- Effective teaching hours per course and study year over all its instances.
WITH pa AS (SELECT DISTINCT * FROM planned_activity),
     ta AS (SELECT DISTINCT * FROM teaching_activity),
     ci AS (SELECT DISTINCT * FROM course_instance),
     clv AS (SELECT DISTINCT * FROM course_layout_version),
     dc AS (SELECT DISTINCT * FROM derived_activity_coeffs),
     hours AS (
       SELECT pa.course_instance_id, round(pa.planned_hours * ta.factor, 2)::DECIMAL(12,2) AS h
       FROM pa JOIN ta ON ta.activity_id = pa.activity_id
       WHERE NOT coalesce(ta.is_derived, false)
       UNION ALL
       SELECT ci.instance_id,
              round(dc.const + dc.hp_coeff * clv.hp + dc.students_coeff * ci.num_students, 2)::DECIMAL(12,2)
       FROM ci
       JOIN clv ON clv.course_code = ci.course_code AND clv.version_no = ci.layout_version_no
       JOIN ta ON coalesce(ta.is_derived, false)
       JOIN dc ON dc.activity_id = ta.activity_id),
     per_instance AS (SELECT course_instance_id, sum(h) AS h FROM hours GROUP BY ALL),
     triples AS (SELECT DISTINCT instance_id, course_code, study_year FROM course_instance)
SELECT triples.course_code, triples.study_year, count(DISTINCT triples.instance_id) AS instances,
       sum(per_instance.h)::DECIMAL(38,2) AS total_effective_hours
FROM per_instance JOIN triples ON triples.instance_id = per_instance.course_instance_id
GROUP BY ALL
