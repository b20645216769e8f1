-- Rows deleted and kept when instances before 2016 go with their plans and allocations.
WITH gone AS (SELECT DISTINCT instance_id FROM course_instance WHERE study_year < 2016),
     ci AS (SELECT DISTINCT * FROM course_instance),
     pa AS (SELECT DISTINCT * FROM planned_activity),
     a AS (SELECT DISTINCT * FROM allocation)
SELECT 'course_instance' AS table_name,
       count(*) FILTER (WHERE instance_id IN (SELECT instance_id FROM gone)) AS deleted_rows,
       count(*) FILTER (WHERE instance_id NOT IN (SELECT instance_id FROM gone)) AS remaining_rows
FROM ci
UNION ALL
SELECT 'planned_activity',
       count(*) FILTER (WHERE course_instance_id IN (SELECT instance_id FROM gone)),
       count(*) FILTER (WHERE course_instance_id NOT IN (SELECT instance_id FROM gone))
FROM pa
UNION ALL
SELECT 'allocation',
       count(*) FILTER (WHERE course_instance_id IN (SELECT instance_id FROM gone)),
       count(*) FILTER (WHERE course_instance_id NOT IN (SELECT instance_id FROM gone))
FROM a
