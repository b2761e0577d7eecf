WITH {period_events},
t AS (
    SELECT count(*) AS sessions, count(DISTINCT session_id) AS distinct_session_ids,
           count(DISTINCT user_pseudo_id) AS users,
           count(*) FILTER (WHERE viewed_item = 1) AS sessions_with_view,
           count(*) FILTER (WHERE added_to_cart = 1) AS sessions_with_cart,
           count(*) FILTER (WHERE began_checkout = 1) AS sessions_with_checkout,
           count(*) FILTER (WHERE purchased = 1) AS sessions_with_purchase,
           coalesce(sum(purchase_revenue_usd), 0.0) AS purchase_revenue_usd
    FROM sessions
)
UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM t) ON COLUMNS(*) INTO NAME metric VALUE value
