WITH {period_events},
labelled AS (
    SELECT 'Device category' AS segment_type, coalesce(device_category, 'unknown') AS segment_value, * FROM funnel
    UNION ALL SELECT 'First-user source / medium', traffic_source || ' / ' || traffic_medium, * FROM funnel
),
agg AS (
    SELECT segment_type, segment_value, count(*) AS n1, CAST(sum(added_to_cart) AS BIGINT) AS n2,
           CAST(sum(began_checkout) AS BIGINT) AS n3, CAST(sum(purchased) AS BIGINT) AS n4
    FROM labelled GROUP BY ALL HAVING count(*) >= 500
)
SELECT segment_type, segment_value, 1::BIGINT AS stage_order, 'Product view' AS stage_name, n1 AS sessions,
       100.0 AS conversion_from_previous_pct, n1 - n2 AS dropoff_to_next_stage FROM agg
UNION ALL SELECT segment_type, segment_value, 2, 'Add to cart', n2, round(100.0 * n2 / nullif(n1, 0), 2), n2 - n3 FROM agg
UNION ALL SELECT segment_type, segment_value, 3, 'Begin checkout', n3, round(100.0 * n3 / nullif(n2, 0), 2), n3 - n4 FROM agg
UNION ALL SELECT segment_type, segment_value, 4, 'Purchase', n4, round(100.0 * n4 / nullif(n3, 0), 2), NULL FROM agg
