-- Allocations entered at or after the end of their study period.
WITH a AS (SELECT DISTINCT * FROM allocation),
     p AS (SELECT DISTINCT instance_id, study_year, study_period FROM course_instance
           WHERE study_period IN ('P1', 'P2', 'P3', 'P4')),
     bounds AS (
       SELECT a.allocation_id, a.course_instance_id, p.study_year, p.study_period, a.entered_at,
              make_timestamptz(p.study_year, 1, 1, 0, 0, 0, 'UTC')
                + to_months(3 * CAST(substr(p.study_period, 2, 1) AS INTEGER)) AS period_end
       FROM a JOIN p ON p.instance_id = a.course_instance_id)
SELECT allocation_id, course_instance_id, study_year, study_period, entered_at,
       CAST(floor(epoch_us(entered_at - period_end) / 86400000000) AS BIGINT) AS days_late
FROM bounds
WHERE entered_at >= period_end
