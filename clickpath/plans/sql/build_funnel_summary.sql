WITH {period_events},
counts AS (
    SELECT count(*) AS n1, count(add_to_cart_timestamp) AS n2, count(begin_checkout_timestamp) AS n3,
           count(purchase_timestamp) AS n4
    FROM funnel
)
SELECT 1::BIGINT AS stage_order, 'Product view' AS stage_name, n1 AS sessions, 100.0 AS conversion_from_previous_stage_pct,
       100.0 AS conversion_from_product_view_pct, n1 - n2 AS dropoff_to_next_stage,
       round(100.0 * (n1 - n2) / nullif(n1, 0), 2) AS dropoff_to_next_stage_pct FROM counts
UNION ALL
SELECT 2, 'Add to cart', n2, round(100.0 * n2 / nullif(n1, 0), 2), round(100.0 * n2 / nullif(n1, 0), 2), n2 - n3,
       round(100.0 * (n2 - n3) / nullif(n2, 0), 2) FROM counts
UNION ALL
SELECT 3, 'Begin checkout', n3, round(100.0 * n3 / nullif(n2, 0), 2), round(100.0 * n3 / nullif(n1, 0), 2), n3 - n4,
       round(100.0 * (n3 - n4) / nullif(n3, 0), 2) FROM counts
UNION ALL
SELECT 4, 'Purchase', n4, round(100.0 * n4 / nullif(n3, 0), 2), round(100.0 * n4 / nullif(n1, 0), 2), NULL, NULL FROM counts
ORDER BY stage_order
