-- Employee periods holding more distinct instances than the smallest stored limit.
WITH a AS (SELECT DISTINCT * FROM allocation),
     ci AS (SELECT DISTINCT * FROM course_instance),
     counts AS (
       SELECT a.employee_id, ci.study_year, ci.study_period,
              count(DISTINCT a.course_instance_id) AS n
       FROM a JOIN ci ON ci.instance_id = a.course_instance_id
       GROUP BY ALL)
SELECT * FROM counts
WHERE n > (SELECT min(max_instances_per_period) FROM allocation_rule)
