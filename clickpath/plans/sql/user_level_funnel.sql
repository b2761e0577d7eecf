WITH {period_events},
per_user AS (
    SELECT s.user_pseudo_id,
           max(CASE WHEN f.session_id IS NOT NULL THEN 1 ELSE 0 END) AS o1,
           max(coalesce(f.added_to_cart, 0)) AS o2, max(coalesce(f.began_checkout, 0)) AS o3,
           max(coalesce(f.purchased, 0)) AS o4,
           max(s.viewed_item) AS a1, max(s.added_to_cart) AS a2, max(s.began_checkout) AS a3, max(s.purchased) AS a4
    FROM sessions s LEFT JOIN funnel f ON f.session_id = s.session_id
    WHERE s.user_pseudo_id IS NOT NULL GROUP BY s.user_pseudo_id
),
t AS (SELECT count(*) FILTER (WHERE o1 = 1) AS o1, count(*) FILTER (WHERE o2 = 1) AS o2,
             count(*) FILTER (WHERE o3 = 1) AS o3, count(*) FILTER (WHERE o4 = 1) AS o4,
             count(*) FILTER (WHERE a1 = 1) AS a1, count(*) FILTER (WHERE a2 = 1) AS a2,
             count(*) FILTER (WHERE a3 = 1) AS a3, count(*) FILTER (WHERE a4 = 1) AS a4 FROM per_user)
SELECT 1 AS stage_order, 'Product view' AS stage_name, o1 AS in_session_users, a1 AS any_session_users,
       round(100.0 * o1 / nullif(o1, 0), 2) AS in_session_pct FROM t
UNION ALL SELECT 2, 'Add to cart', o2, a2, round(100.0 * o2 / nullif(o1, 0), 2) FROM t
UNION ALL SELECT 3, 'Begin checkout', o3, a3, round(100.0 * o3 / nullif(o1, 0), 2) FROM t
UNION ALL SELECT 4, 'Purchase', o4, a4, round(100.0 * o4 / nullif(o1, 0), 2) FROM t
