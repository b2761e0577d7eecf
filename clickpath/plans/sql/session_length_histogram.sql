WITH {period_events}
SELECT CAST(pow(2, floor(log2(event_count) + 1e-9)) AS BIGINT) AS bucket_low, count(*) AS sessions,
       count(DISTINCT user_pseudo_id) AS users, sum(event_count) AS events,
       count(*) FILTER (WHERE purchased = 1) AS sessions_with_purchase
FROM sessions GROUP BY 1
