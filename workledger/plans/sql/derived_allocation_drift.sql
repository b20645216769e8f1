-- Derived-activity allocations whose frozen hours differ from the formula now.
WITH a AS (SELECT DISTINCT * FROM allocation),
     ta AS (SELECT DISTINCT * FROM teaching_activity),
     ci AS (SELECT DISTINCT * FROM course_instance),
     clv AS (SELECT DISTINCT * FROM course_layout_version),
     dc AS (SELECT DISTINCT * FROM derived_activity_coeffs),
     derived AS (
       SELECT ci.instance_id AS course_instance_id, ta.activity_id,
              round(dc.const + dc.hp_coeff * clv.hp + dc.students_coeff * ci.num_students, 2)::DECIMAL(12,2) AS effective_hours
       FROM ci
       JOIN clv ON clv.course_code = ci.course_code AND clv.version_no = ci.layout_version_no
       JOIN ta ON coalesce(ta.is_derived, false)
       JOIN dc ON dc.activity_id = ta.activity_id)
SELECT a.allocation_id, a.course_instance_id, a.activity_id, a.allocated_hours,
       derived.effective_hours, a.allocated_hours - derived.effective_hours AS difference
FROM a JOIN derived
  ON derived.course_instance_id = a.course_instance_id AND derived.activity_id = a.activity_id
WHERE a.allocated_hours <> derived.effective_hours
