WITH {period_events},
expanded AS (
    SELECT 'all' AS dimension, 'all' AS dimension_value, * FROM sessions
    UNION ALL SELECT 'device', coalesce(device_category, 'unknown'), * FROM sessions
    UNION ALL SELECT 'source_medium', traffic_source || ' / ' || traffic_medium, * FROM sessions
),
days AS (SELECT CAST(unnest(generate_series(DATE '2020-11-01', DATE '2021-01-31', INTERVAL 1 DAY)) AS DATE) AS day),
complete AS (
    SELECT d.day, k.dimension, k.dimension_value, count(e.event_count) AS sessions,
           count(*) FILTER (WHERE e.purchased = 1) AS purchase_sessions, coalesce(sum(e.purchase_revenue_usd), 0) AS purchase_revenue_usd
    FROM days d CROSS JOIN (SELECT DISTINCT dimension, dimension_value FROM expanded) k
    LEFT JOIN expanded e ON e.session_date = d.day AND e.dimension = k.dimension AND e.dimension_value = k.dimension_value
    GROUP BY ALL
),
long AS (
    SELECT day, dimension, dimension_value, sessions, unnest(['sessions', 'purchase_sessions', 'purchase_revenue_usd']) AS metric,
           unnest([CAST(sessions AS DOUBLE), purchase_sessions, purchase_revenue_usd]) AS value
    FROM complete
),
judged AS (
    SELECT l.day, l.dimension, l.dimension_value, l.metric, l.value, avg(b.value) AS baseline_mean, stddev_samp(b.value) AS baseline_sd
    FROM long l JOIN long b ON b.dimension = l.dimension AND b.dimension_value = l.dimension_value AND b.metric = l.metric
         AND b.day BETWEEN l.day - 28 AND l.day - 1
    WHERE l.day >= DATE '2020-11-29'
    GROUP BY ALL HAVING sum(b.sessions) >= 500 AND min(b.value) < max(b.value)
)
SELECT *, (value - baseline_mean) / baseline_sd AS score FROM judged WHERE abs(value - baseline_mean) / baseline_sd > 3
