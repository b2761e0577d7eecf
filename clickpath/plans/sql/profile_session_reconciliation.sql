WITH p AS (SELECT DISTINCT user_pseudo_id FROM user_profiles WHERE user_pseudo_id IS NOT NULL),
e AS (SELECT DISTINCT user_pseudo_id FROM ga_events WHERE user_pseudo_id IS NOT NULL),
both_sides AS (SELECT p.user_pseudo_id AS pu, e.user_pseudo_id AS eu FROM p FULL OUTER JOIN e ON p.user_pseudo_id = e.user_pseudo_id),
versions AS (SELECT user_pseudo_id, snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM user_profiles) GROUP BY ALL)
SELECT 'users_in_both' AS metric, CAST(count(*) FILTER (WHERE pu IS NOT NULL AND eu IS NOT NULL) AS BIGINT) AS value FROM both_sides
UNION ALL SELECT 'users_only_in_profiles', count(*) FILTER (WHERE eu IS NULL) FROM both_sides
UNION ALL SELECT 'users_only_in_events', count(*) FILTER (WHERE pu IS NULL) FROM both_sides
UNION ALL SELECT 'profile_rows_repeated', (SELECT count(*) FROM user_profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_profiles))
UNION ALL SELECT 'conflicting_profile_days', count(*) FILTER (WHERE n > 1) FROM versions
