WITH {period_events}
SELECT campaign_name, count(*) AS product_view_sessions, CAST(sum(added_to_cart) AS BIGINT) AS cart_sessions,
       CAST(sum(began_checkout) AS BIGINT) AS checkout_sessions, CAST(sum(purchased) AS BIGINT) AS purchase_sessions,
       round(100.0 * sum(purchased) / count(*), 2) AS view_to_purchase_pct
FROM funnel GROUP BY campaign_name
