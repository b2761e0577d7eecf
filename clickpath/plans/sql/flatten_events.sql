SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
       make_timestamp(event_timestamp) AS event_timestamp,
       event_name, user_pseudo_id,
       (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS ga_session_id,
       device.category AS device_category, device.operating_system AS operating_system, geo.country AS country,
       coalesce(traffic_source.source, '(direct)') AS traffic_source,
       coalesce(traffic_source.medium, '(none)') AS traffic_medium,
       coalesce(traffic_source.name, '(not set)') AS campaign_name,
       coalesce(ecommerce.purchase_revenue_in_usd, 0.0) AS purchase_revenue_usd
FROM ga_events
WHERE event_date BETWEEN '20201101' AND '20210131'
