WITH rows AS (
    SELECT user_pseudo_id, event_timestamp AS ts, event_name,
           (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid
    FROM ga_events
    WHERE event_date BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000000 THEN 1 ELSE 0 END AS starts
    FROM rows WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_pseudo_id ORDER BY ts, starts DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM marked
)
SELECT user_pseudo_id, CAST(session_number AS BIGINT) AS session_number,
       make_timestamp(min(ts)) AS session_start_timestamp, make_timestamp(max(ts)) AS session_end_timestamp,
       count(*) AS event_count, count(DISTINCT sid) AS distinct_session_ids,
       CAST(max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchased
FROM numbered GROUP BY user_pseudo_id, session_number
