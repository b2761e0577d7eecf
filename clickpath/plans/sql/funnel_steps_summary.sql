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
counts AS (
    SELECT funnel_id, 1 AS step_order, count(*) AS n FROM t1 GROUP BY ALL
    UNION ALL SELECT funnel_id, 2, count(*) FROM t2 GROUP BY ALL
    UNION ALL SELECT funnel_id, 3, count(*) FROM t3 GROUP BY ALL
    UNION ALL SELECT funnel_id, 4, count(*) FROM t4 GROUP BY ALL
),
joined AS (
    SELECT s.funnel_id, s.step_order, s.funnel_name, s.step_label, coalesce(c.n, 0) AS n,
           coalesce(lag(c.n) OVER (PARTITION BY s.funnel_id ORDER BY s.step_order), 0) AS prev,
           coalesce(first_value(c.n) OVER (PARTITION BY s.funnel_id ORDER BY s.step_order), 0) AS first_n
    FROM steps s LEFT JOIN counts c ON c.funnel_id = s.funnel_id AND c.step_order = s.step_order
)
SELECT funnel_id, step_order, funnel_name, step_label, n AS sessions,
       CASE WHEN step_order = 1 THEN 100.0 ELSE round(100.0 * n / nullif(prev, 0), 2) END AS conversion_from_previous_pct,
       CASE WHEN step_order = 1 THEN 100.0 ELSE round(100.0 * n / nullif(first_n, 0), 2) END AS conversion_from_first_pct
FROM joined
