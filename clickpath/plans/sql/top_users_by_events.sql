SELECT CAST(row_number() OVER (ORDER BY events DESC, user_pseudo_id) AS INTEGER) AS rank, user_pseudo_id, events, sessions
FROM (
    SELECT user_pseudo_id, count(*) AS events,
           count(DISTINCT (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value) AS sessions
    FROM ga_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
)
ORDER BY events DESC, user_pseudo_id
LIMIT 20
