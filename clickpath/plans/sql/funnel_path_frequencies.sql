WITH {period_events},
rows AS (
    SELECT DISTINCT user_pseudo_id, ga_session_id, ts, event_name,
           CASE event_name WHEN 'view_item' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'begin_checkout' THEN 3 ELSE 4 END AS stage
    FROM kept
    WHERE user_pseudo_id IS NOT NULL AND event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')
),
heads AS (
    SELECT *, lag(event_name) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY ts, stage) AS prev FROM rows
),
paths AS (
    SELECT string_agg(event_name, ' > ' ORDER BY ts, stage) AS path, count(*) AS path_length,
           bool_or(event_name = 'purchase') AS has_purchase
    FROM heads WHERE prev IS NULL OR prev <> event_name
    GROUP BY user_pseudo_id, ga_session_id
),
counts AS (
    SELECT path, CAST(path_length AS INTEGER) AS path_length, count(*) AS sessions,
           count(*) FILTER (WHERE has_purchase) AS purchasing_sessions
    FROM paths GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INTEGER) AS rank, path, path_length, sessions,
       purchasing_sessions, round(100.0 * sessions / (SELECT count(*) FROM paths), 2) AS share_pct
FROM counts
ORDER BY sessions DESC, path
LIMIT 50
