WITH {period_events},
c AS (SELECT count(*) AS n1, count(add_to_cart_timestamp) AS n2, count(begin_checkout_timestamp) AS n3,
             count(purchase_timestamp) AS n4 FROM funnel),
pairs AS (
    SELECT 'view_to_cart' AS transition, n2 AS successes, n1 AS trials FROM c
    UNION ALL SELECT 'cart_to_checkout', n3, n2 FROM c
    UNION ALL SELECT 'checkout_to_purchase', n4, n3 FROM c
    UNION ALL SELECT 'view_to_purchase', n4, n1 FROM c
),
rates AS (SELECT *, successes * 1.0 / nullif(trials, 0) AS p, 1.96 AS z FROM pairs)
SELECT transition, successes, trials, round(100.0 * p, 2) AS rate_pct,
       CASE WHEN trials > 0 THEN round(100.0 * greatest(0.0, (p + z * z / (2 * trials)
            - z * sqrt(p * (1 - p) / trials + z * z / (4.0 * trials * trials))) / (1 + z * z / trials)), 2) END AS ci_lower_pct,
       CASE WHEN trials > 0 THEN round(100.0 * least(1.0, (p + z * z / (2 * trials)
            + z * sqrt(p * (1 - p) / trials + z * z / (4.0 * trials * trials))) / (1 + z * z / trials)), 2) END AS ci_upper_pct
FROM rates
