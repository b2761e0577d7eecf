SELECT event_name,
       count(*) AS event_count,
       count(DISTINCT user_pseudo_id) AS unique_users,
       min(try_strptime(event_date, '%Y%m%d')::DATE) FILTER (WHERE regexp_full_match(event_date, '[0-9]{8}')) AS first_event_date,
       max(try_strptime(event_date, '%Y%m%d')::DATE) FILTER (WHERE regexp_full_match(event_date, '[0-9]{8}')) AS last_event_date
FROM ga_events
GROUP BY event_name
ORDER BY event_count DESC, event_name
