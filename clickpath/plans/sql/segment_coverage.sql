WITH {period_events},
labelled AS (
    SELECT 'Device category' AS segment_type, coalesce(device_category, 'unknown') AS segment_value FROM funnel
    UNION ALL SELECT 'First-user source / medium', traffic_source || ' / ' || traffic_medium FROM funnel
),
agg AS (SELECT segment_type, segment_value, count(*) AS v FROM labelled GROUP BY ALL),
total AS (SELECT count(*) AS funnel_sessions FROM funnel)
SELECT t.segment_type, total.funnel_sessions,
       CAST(coalesce(sum(v) FILTER (WHERE v >= 500), 0) AS BIGINT) AS reported_sessions,
       CAST(total.funnel_sessions - coalesce(sum(v) FILTER (WHERE v >= 500), 0) AS BIGINT) AS suppressed_sessions,
       count(v) FILTER (WHERE v >= 500) AS reported_segments,
       count(v) FILTER (WHERE v < 500) AS suppressed_segments
FROM (VALUES ('Device category'), ('First-user source / medium')) t(segment_type)
LEFT JOIN agg ON agg.segment_type = t.segment_type
CROSS JOIN total
GROUP BY t.segment_type, total.funnel_sessions
