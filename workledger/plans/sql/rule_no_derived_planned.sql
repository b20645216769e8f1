-- Plan rows for derived activities.
SELECT DISTINCT pa.planned_activity_id, pa.course_instance_id, pa.activity_id, pa.planned_hours,
       'activity ' || pa.activity_id || ' is derived; its hours are computed, not planned' AS reason
FROM planned_activity pa
WHERE pa.activity_id IN (SELECT activity_id FROM teaching_activity WHERE is_derived)
