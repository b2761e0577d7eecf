WITH {period_events},
rows AS (SELECT user_pseudo_id, ga_session_id, ts, event_name FROM kept WHERE user_pseudo_id IS NOT NULL),
ordered AS (
    SELECT event_name AS from_event,
           coalesce(lead(event_name) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY ts, event_name), '(exit)') AS to_event
    FROM rows
    UNION ALL
    SELECT '(start)', arg_min(event_name, (ts, event_name)) FROM rows GROUP BY user_pseudo_id, ga_session_id
),
counts AS (SELECT from_event, to_event, count(*) AS transitions FROM ordered GROUP BY ALL)
SELECT from_event, to_event, transitions,
       round(100.0 * transitions / sum(transitions) OVER (PARTITION BY from_event), 4) AS share_pct
FROM counts
