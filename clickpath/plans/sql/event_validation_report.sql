WITH rows AS (
    SELECT *,
        list_filter(event_params, lambda p: p.key = 'ga_session_id') AS sid_entries,
        regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL AS valid_day
    FROM ga_events
),
flags AS (
    SELECT *,
        sid_entries[1].value.int_value AS first_int,
        sid_entries[1].value.string_value AS first_str,
        len(sid_entries) AS n_entries,
        len(list_distinct(list_filter([e.value.int_value FOR e IN sid_entries], lambda v: v IS NOT NULL))) AS n_ints
    FROM rows
),
t AS (
    SELECT count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ga_events)) AS exact_duplicate_rows,
        count(*) FILTER (WHERE NOT valid_day) AS malformed_event_date,
        count(*) FILTER (WHERE valid_day AND (event_date < '20201101' OR event_date > '20210131')) AS outside_period_rows,
        count(*) FILTER (WHERE first_int IS NULL) AS missing_session_id,
        count(*) FILTER (WHERE n_entries >= 1 AND first_int IS NULL AND first_str IS NOT NULL) AS string_session_id,
        count(*) FILTER (WHERE n_entries >= 2) AS repeated_session_id_key,
        count(*) FILTER (WHERE n_ints >= 2) AS conflicting_session_id,
        count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_user_rows,
        count(*) FILTER (WHERE valid_day AND CAST(try_strptime(event_date, '%Y%m%d') AS DATE)
                                 > CAST(to_timestamp(event_timestamp / 1000000.0 - 8 * 3600) AS DATE)) AS late_rows,
        count(*) FILTER (WHERE event_name = 'purchase' AND ecommerce.purchase_revenue_in_usd IS NULL) AS purchase_null_revenue,
        count(*) FILTER (WHERE event_name = 'purchase' AND ecommerce.purchase_revenue_in_usd < 0) AS purchase_negative_revenue,
        count(*) FILTER (WHERE event_name <> 'purchase' AND ecommerce.purchase_revenue_in_usd IS NOT NULL) AS non_purchase_revenue,
        count(ecommerce.transaction_id) FILTER (WHERE event_name = 'purchase')
            - count(DISTINCT ecommerce.transaction_id) FILTER (WHERE event_name = 'purchase') AS refired_transactions,
        count(*) FILTER (WHERE device.category IS NOT NULL AND device.category NOT IN ('desktop', 'mobile', 'tablet'))
            AS unlisted_device_rows
    FROM flags
)
UNPIVOT (SELECT CAST(COLUMNS(*) AS BIGINT) FROM t) ON COLUMNS(*) INTO NAME metric VALUE value
