WITH {period_events},
e AS (SELECT count(*) FILTER (WHERE viewed_item = 1) AS e1, count(*) FILTER (WHERE added_to_cart = 1) AS e2,
             count(*) FILTER (WHERE began_checkout = 1) AS e3, count(*) FILTER (WHERE purchased = 1) AS e4 FROM sessions),
o AS (SELECT count(*) AS o1, count(add_to_cart_timestamp) AS o2, count(begin_checkout_timestamp) AS o3,
             count(purchase_timestamp) AS o4 FROM funnel)
SELECT 1::BIGINT AS stage_order, 'Product view' AS stage_name, e1 AS sessions_with_event, o1 AS sessions_in_order, e1 - o1 AS gap FROM e, o
UNION ALL SELECT 2, 'Add to cart', e2, o2, e2 - o2 FROM e, o
UNION ALL SELECT 3, 'Begin checkout', e3, o3, e3 - o3 FROM e, o
UNION ALL SELECT 4, 'Purchase', e4, o4, e4 - o4 FROM e, o
