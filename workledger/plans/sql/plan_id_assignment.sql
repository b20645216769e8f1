-- Plans with ids filled after the largest stored id, in instance, activity, hours order.
WITH pa AS (SELECT DISTINCT * FROM planned_activity),
     top AS (SELECT coalesce(max(planned_activity_id), 0) AS m FROM pa)
SELECT planned_activity_id, course_instance_id, activity_id, planned_hours
FROM pa WHERE planned_activity_id IS NOT NULL
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY course_instance_id, activity_id, planned_hours),
       course_instance_id, activity_id, planned_hours
FROM pa WHERE planned_activity_id IS NULL
