SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
       CAST(date_diff('day', CAST(to_timestamp(event_timestamp / 1000000.0 - 8 * 3600) AS DATE),
                      CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM ga_events
WHERE regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
GROUP BY 1, 2
