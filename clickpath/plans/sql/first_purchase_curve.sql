WITH {period_events},
users AS (
    SELECT min(session_date) AS first_day, min(session_date) FILTER (WHERE purchased = 1) AS bought
    FROM sessions WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
),
durations AS (SELECT coalesce(bought, DATE '2021-01-31') - first_day AS days, bought IS NOT NULL AS buyer FROM users),
daily AS (
    SELECT day, count(*) FILTER (WHERE days >= day) AS at_risk, count(*) FILTER (WHERE days = day AND buyer) AS first_purchases
    FROM durations, (SELECT unnest(range(0, (SELECT max(days) + 1 FROM durations))) AS day) GROUP BY day
)
SELECT CAST(day AS INTEGER) AS day, at_risk, first_purchases,
       100.0 * (1 - product(1 - first_purchases / at_risk) OVER (ORDER BY day)) AS purchased_pct
FROM daily
