WITH purchases AS (
    SELECT *, coalesce(ecommerce.purchase_revenue_in_usd, 0) AS usd, ecommerce.transaction_id AS tx,
           (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS s
    FROM ga_events WHERE event_name = 'purchase' AND event_date BETWEEN '20201101' AND '20210131'
),
different AS (SELECT DISTINCT * FROM purchases),
once AS (
    SELECT usd FROM purchases WHERE tx IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx ORDER BY event_timestamp, ecommerce.purchase_revenue_in_usd DESC NULLS LAST) = 1
),
totals AS (
    SELECT 1 AS step_order, 'sessions_table' AS step, count(*) AS n, sum(usd) AS usd FROM purchases WHERE s IS NOT NULL
    UNION ALL SELECT 2, 'missing_session_id', count(*), sum(usd) FROM purchases WHERE s IS NULL
    UNION ALL SELECT 3, 'exact_repeats', (SELECT count(*) FROM different) - count(*), (SELECT sum(usd) FROM different) - sum(usd) FROM purchases
    UNION ALL SELECT 4, 'missing_transaction_id', -count(*), -sum(usd) FROM different WHERE tx IS NULL
    UNION ALL SELECT 5, 'fired_again', (SELECT count(*) FROM once) - count(*), (SELECT sum(usd) FROM once) - sum(usd) FROM different WHERE tx IS NOT NULL
    UNION ALL SELECT 6, 'counted_once', count(*), sum(usd) FROM once
)
SELECT step_order, step, n AS events, round(coalesce(usd, 0), 2) AS amount_usd FROM totals
