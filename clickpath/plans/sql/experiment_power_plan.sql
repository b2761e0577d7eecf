WITH {period_events},
reached AS (
    SELECT count(*) AS n1, count(add_to_cart_timestamp) AS n2, count(begin_checkout_timestamp) AS n3, count(purchase_timestamp) AS n4 FROM funnel
),
baselines AS (
    SELECT 'view_to_cart' AS metric, n2 / nullif(n1, 0) AS p, n1 AS units, NULL AS variance FROM reached
    UNION ALL SELECT 'checkout_to_purchase', n4 / nullif(n3, 0), n3, NULL FROM reached
    UNION ALL SELECT 'view_to_purchase', n4 / nullif(n1, 0), n1, NULL FROM reached
    UNION ALL SELECT 'revenue_per_session', avg(purchase_revenue_usd), count(*), var_samp(purchase_revenue_usd) FROM sessions
),
lifted AS (SELECT *, unnest([5, 10, 20]) AS lift, p * (1 + lift / 100) AS q FROM baselines),
needed AS (
    SELECT *, CASE
        WHEN p <= 0 OR (metric <> 'revenue_per_session' AND q > 1) THEN NULL
        WHEN metric = 'revenue_per_session' THEN ceil(2 * (1.959964 + 0.841621) ^ 2 * variance / (p * lift / 100) ^ 2)
        ELSE ceil((1.959964 + 0.841621) ^ 2 * (p * (1 - p) + q * (1 - q)) / (q - p) ^ 2) END AS per_arm
    FROM lifted
)
SELECT metric, lift AS relative_lift_pct, p AS baseline, CAST(per_arm AS BIGINT) AS units_per_arm,
       CAST(ceil(2 * per_arm * 92 / units) AS BIGINT) AS days_needed
FROM needed
