WITH {period_events}
SELECT session_id, view_item_timestamp, add_to_cart_timestamp, begin_checkout_timestamp, purchase_timestamp FROM funnel
