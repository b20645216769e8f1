-- Instance ids that no allocation refers to.
SELECT DISTINCT instance_id FROM course_instance
WHERE instance_id NOT IN (SELECT course_instance_id FROM allocation)
