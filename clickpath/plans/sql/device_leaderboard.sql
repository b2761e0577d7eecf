WITH {period_events},
agg AS (
    SELECT coalesce(device_category, 'unknown') AS segment_value, count(*) AS v, CAST(sum(purchased) AS BIGINT) AS p,
           sum(CASE WHEN purchased = 1 THEN session_revenue ELSE 0.0 END) AS rev
    FROM funnel GROUP BY 1 HAVING count(*) >= 500
),
r AS (SELECT *, p * 1.0 / v AS rate, 1.96 AS z FROM agg)
SELECT segment_value, v AS product_view_sessions, p AS purchase_sessions,
       round(100.0 * p / v, 2) AS view_to_purchase_conversion_pct,
       round(100.0 * greatest(0.0, (rate + z * z / (2 * v) - z * sqrt(rate * (1 - rate) / v + z * z / (4.0 * v * v))) / (1 + z * z / v)), 2) AS view_to_purchase_ci_lower_pct,
       round(100.0 * least(1.0, (rate + z * z / (2 * v) + z * sqrt(rate * (1 - rate) / v + z * z / (4.0 * v * v))) / (1 + z * z / v)), 2) AS view_to_purchase_ci_upper_pct,
       round(rev / v, 2) AS revenue_per_product_view_session_usd
FROM r ORDER BY view_to_purchase_conversion_pct DESC, segment_value
