WITH {period_events},
labelled AS (
    SELECT 'Device category' AS segment_type, coalesce(device_category, 'unknown') AS segment_value, * FROM funnel
    UNION ALL
    SELECT 'First-user source / medium', traffic_source || ' / ' || traffic_medium, * FROM funnel
),
agg AS (
    SELECT segment_type, segment_value,
           count(*) AS v, sum(added_to_cart) AS c, sum(began_checkout) AS k, sum(purchased) AS p,
           sum(CASE WHEN purchased = 1 THEN session_revenue ELSE 0.0 END) AS rev
    FROM labelled GROUP BY segment_type, segment_value
),
overall AS (SELECT sum(purchased) * 1.0 / nullif(count(*), 0) AS p0 FROM funnel),
rates AS (SELECT agg.*, p * 1.0 / v AS rate, overall.p0, 1.96 AS z FROM agg CROSS JOIN overall WHERE v >= 500)
SELECT segment_type, segment_value,
       v AS product_view_sessions, CAST(c AS BIGINT) AS cart_sessions, CAST(k AS BIGINT) AS checkout_sessions,
       CAST(p AS BIGINT) AS purchase_sessions,
       round(100.0 * c / nullif(v, 0), 2) AS view_to_cart_conversion_pct,
       round(100.0 * k / nullif(c, 0), 2) AS cart_to_checkout_conversion_pct,
       round(100.0 * p / nullif(k, 0), 2) AS checkout_to_purchase_conversion_pct,
       round(100.0 * p / nullif(v, 0), 2) AS view_to_purchase_conversion_pct,
       round(100.0 * greatest(0.0, (rate + z * z / (2 * v) - z * sqrt(rate * (1 - rate) / v + z * z / (4.0 * v * v))) / (1 + z * z / v)), 2)
           AS view_to_purchase_ci_lower_pct,
       round(100.0 * least(1.0, (rate + z * z / (2 * v) + z * sqrt(rate * (1 - rate) / v + z * z / (4.0 * v * v))) / (1 + z * z / v)), 2)
           AS view_to_purchase_ci_upper_pct,
       round(100.0 * (rate - p0), 2) AS difference_vs_overall_percentage_points,
       CASE WHEN p0 = 0 THEN NULL ELSE round(100.0 * (rate / p0 - 1), 2) END AS relative_lift_vs_overall_pct,
       round(rev, 2) AS purchase_revenue_usd,
       round(rev / nullif(v, 0), 2) AS revenue_per_product_view_session_usd
FROM rates
