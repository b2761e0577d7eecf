WITH {period_events},
labelled AS (
    SELECT 'Device category' AS segment_type, coalesce(device_category, 'unknown') AS segment_value FROM funnel
    UNION ALL SELECT 'First-user source / medium', traffic_source || ' / ' || traffic_medium FROM funnel
),
segments AS (SELECT segment_type, segment_value FROM labelled GROUP BY ALL HAVING count(*) >= 500)
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS row_count
UNION ALL SELECT 'funnel_sessions', (SELECT count(*) FROM funnel)
UNION ALL SELECT 'funnel_summary', 4
UNION ALL SELECT 'funnel_segment_summary', (SELECT count(*) FROM segments)
UNION ALL SELECT 'funnel_segment_statistics', (SELECT count(*) FROM segments)
