WITH {period_events},
user_weeks AS (
    SELECT DISTINCT user_pseudo_id, CAST(date_trunc('week', session_date) AS DATE) AS week
    FROM sessions WHERE user_pseudo_id IS NOT NULL
),
cohorts AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM user_weeks GROUP BY user_pseudo_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week),
activity AS (
    SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
           count(*) AS active_users
    FROM user_weeks w JOIN cohorts c USING (user_pseudo_id) GROUP BY 1, 2
)
SELECT a.cohort_week, a.week_offset, s.cohort_users, a.active_users,
       round(100.0 * a.active_users / s.cohort_users, 2) AS retention_pct
FROM activity a JOIN sizes s USING (cohort_week)
