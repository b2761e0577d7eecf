WITH rows AS (
    SELECT ecommerce.transaction_id AS transaction_id, event_timestamp AS ts,
           ecommerce.purchase_revenue_in_usd AS revenue, user_pseudo_id,
           (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid
    FROM ga_events
    WHERE event_name = 'purchase' AND event_date BETWEEN '20201101' AND '20210131'
      AND ecommerce.transaction_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY ts, revenue DESC NULLS LAST, user_pseudo_id NULLS LAST, sid NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY transaction_id) AS purchase_events
    FROM rows
),
fires AS (SELECT transaction_id, count(DISTINCT ts) AS distinct_fire_times FROM rows GROUP BY transaction_id)
SELECT r.transaction_id, r.user_pseudo_id, r.sid AS ga_session_id, make_timestamp(r.ts) AS first_purchase_timestamp,
       r.revenue AS revenue_usd, r.purchase_events, f.distinct_fire_times
FROM ranked r JOIN fires f USING (transaction_id) WHERE r.rn = 1
