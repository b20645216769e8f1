-- Activities plus two literal rows; an omitted derived flag is false.
SELECT activity_id, activity_name, factor, coalesce(is_derived, false) AS is_derived
FROM (SELECT DISTINCT * FROM teaching_activity)
UNION ALL SELECT 12, 'Guest lecture', 2.75::DECIMAL(6,2), false
UNION ALL SELECT 13, 'Peer assessment', 1.20::DECIMAL(6,2), true
