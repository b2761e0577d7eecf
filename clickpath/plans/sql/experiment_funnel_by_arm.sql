WITH {period_events},
clean AS (
    SELECT experiment_id, user_pseudo_id, arg_min(lower(trim(variant)), (assigned_timestamp, lower(trim(variant)))) AS variant,
           min(assigned_timestamp) AS first_assigned, count(DISTINCT lower(trim(variant))) AS variant_count
    FROM experiment_assignments GROUP BY ALL
),
users AS (
    SELECT c.experiment_id, c.user_pseudo_id, c.first_assigned, e.end_date,
           CASE WHEN c.variant = lower(trim(e.control_variant)) THEN 'control' WHEN c.variant = 'treatment' THEN 'treatment' END AS arm
    FROM clean c JOIN experiments e USING (experiment_id) WHERE c.variant_count = 1
),
units AS (
    SELECT u.experiment_id, u.arm, f.session_id, f.added_to_cart, f.began_checkout, f.purchased
    FROM users u JOIN sessions s ON s.user_pseudo_id = u.user_pseudo_id
    JOIN funnel f ON f.session_id = s.session_id
    WHERE s.session_start_timestamp >= u.first_assigned AND s.session_date <= u.end_date AND u.arm IS NOT NULL
),
stats AS (
    SELECT experiment_id, arm, count(*) AS n1, sum(added_to_cart) AS n2, sum(began_checkout) AS n3, sum(purchased) AS n4
    FROM units GROUP BY ALL
),
scaffold AS (
    SELECT e.experiment_id, a.arm, s.stage_order, s.stage_name
    FROM experiments e, (VALUES ('control'), ('treatment')) a(arm),
         (VALUES (1, 'Product view'), (2, 'Add to cart'), (3, 'Begin checkout'), (4, 'Purchase')) s(stage_order, stage_name)
)
SELECT sc.experiment_id, sc.arm AS variant, CAST(sc.stage_order AS BIGINT) AS stage_order, sc.stage_name,
       CAST(coalesce(CASE sc.stage_order WHEN 1 THEN st.n1 WHEN 2 THEN st.n2 WHEN 3 THEN st.n3 ELSE st.n4 END, 0) AS BIGINT) AS sessions,
       round(100.0 * coalesce(CASE sc.stage_order WHEN 1 THEN st.n1 WHEN 2 THEN st.n2 WHEN 3 THEN st.n3 ELSE st.n4 END, 0)
             / nullif(coalesce(st.n1, 0), 0), 2) AS conversion_from_product_view_pct
FROM scaffold sc LEFT JOIN stats st ON st.experiment_id = sc.experiment_id AND st.arm = sc.arm
