WITH {period_events},
steps AS (SELECT DISTINCT funnel_id, funnel_name, step_order, step_label, event_name FROM funnel_steps),
tagged AS (
    SELECT s.funnel_id, s.step_order, k.user_pseudo_id, k.ga_session_id, k.ts
    FROM kept k JOIN steps s ON k.event_name = s.event_name
    WHERE k.user_pseudo_id IS NOT NULL
),
t1 AS (SELECT funnel_id, user_pseudo_id, ga_session_id, min(ts) AS t FROM tagged WHERE step_order = 1 GROUP BY ALL),
t2 AS (SELECT p.funnel_id, p.user_pseudo_id, p.ga_session_id, min(e.ts) AS t FROM t1 p JOIN tagged e
       ON e.funnel_id = p.funnel_id AND e.user_pseudo_id = p.user_pseudo_id AND e.ga_session_id = p.ga_session_id
      AND e.step_order = 2 AND e.ts >= p.t GROUP BY ALL),
t3 AS (SELECT p.funnel_id, p.user_pseudo_id, p.ga_session_id, min(e.ts) AS t FROM t2 p JOIN tagged e
       ON e.funnel_id = p.funnel_id AND e.user_pseudo_id = p.user_pseudo_id AND e.ga_session_id = p.ga_session_id
      AND e.step_order = 3 AND e.ts >= p.t GROUP BY ALL),
t4 AS (SELECT p.funnel_id, p.user_pseudo_id, p.ga_session_id, min(e.ts) AS t FROM t3 p JOIN tagged e
       ON e.funnel_id = p.funnel_id AND e.user_pseudo_id = p.user_pseudo_id AND e.ga_session_id = p.ga_session_id
      AND e.step_order = 4 AND e.ts >= p.t GROUP BY ALL),
reached AS (
    SELECT t1.funnel_id, t1.user_pseudo_id, t1.ga_session_id,
           t2.t IS NOT NULL AS r2, t3.t IS NOT NULL AS r3, t4.t IS NOT NULL AS r4
    FROM t1
    LEFT JOIN t2 USING (funnel_id, user_pseudo_id, ga_session_id)
    LEFT JOIN t3 USING (funnel_id, user_pseudo_id, ga_session_id)
    LEFT JOIN t4 USING (funnel_id, user_pseudo_id, ga_session_id)
),
segmented AS (
    SELECT r.*, 'Device category' AS segment_type, coalesce(s.device_category, 'unknown') AS segment_value
    FROM reached r JOIN sessions s USING (user_pseudo_id, ga_session_id)
    UNION ALL
    SELECT r.*, 'First-user source / medium', s.traffic_source || ' / ' || s.traffic_medium
    FROM reached r JOIN sessions s USING (user_pseudo_id, ga_session_id)
),
seg_counts AS (
    SELECT funnel_id, segment_type, segment_value, count(*) AS n1,
           count(*) FILTER (WHERE r2) AS n2, count(*) FILTER (WHERE r3) AS n3, count(*) FILTER (WHERE r4) AS n4
    FROM segmented GROUP BY ALL HAVING count(*) >= 500
),
long_counts AS (
    SELECT funnel_id, segment_type, segment_value, 1 AS step_order, n1 AS n, n1 AS prev, n1 AS first_n FROM seg_counts
    UNION ALL SELECT funnel_id, segment_type, segment_value, 2, n2, n1, n1 FROM seg_counts
    UNION ALL SELECT funnel_id, segment_type, segment_value, 3, n3, n2, n1 FROM seg_counts
    UNION ALL SELECT funnel_id, segment_type, segment_value, 4, n4, n3, n1 FROM seg_counts
)
SELECT c.funnel_id, s.funnel_name, c.segment_type, c.segment_value, c.step_order, s.step_label, c.n AS sessions,
       CASE WHEN c.step_order = 1 THEN 100.0 ELSE round(100.0 * c.n / nullif(c.prev, 0), 2) END AS conversion_from_previous_pct,
       CASE WHEN c.step_order = 1 THEN 100.0 ELSE round(100.0 * c.n / nullif(c.first_n, 0), 2) END AS conversion_from_first_pct
FROM long_counts c JOIN steps s ON s.funnel_id = c.funnel_id AND s.step_order = c.step_order
