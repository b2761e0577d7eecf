WITH {period_events},
t AS (
    SELECT count(*) - count(DISTINCT session_id) AS duplicate_session_ids,
           count(*) FILTER (WHERE add_to_cart_timestamp < view_item_timestamp) AS cart_before_view,
           count(*) FILTER (WHERE begin_checkout_timestamp IS NOT NULL
                              AND (add_to_cart_timestamp IS NULL OR add_to_cart_timestamp > begin_checkout_timestamp))
               AS checkout_without_prior_cart,
           count(*) FILTER (WHERE purchase_timestamp IS NOT NULL
                              AND (begin_checkout_timestamp IS NULL OR begin_checkout_timestamp > purchase_timestamp))
               AS purchase_without_prior_checkout
    FROM funnel
)
UNPIVOT (SELECT CAST(COLUMNS(*) AS BIGINT) FROM t) ON COLUMNS(*) INTO NAME metric VALUE value
