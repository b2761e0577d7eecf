SELECT event_date, event_timestamp, event_name, user_pseudo_id, reason FROM (
    SELECT *,
        CASE
            WHEN NOT (regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL)
                 AND NOT (event_date BETWEEN '20201101' AND '20210131' AND sid IS NOT NULL) THEN 'malformed_date'
            WHEN NOT event_date BETWEEN '20201101' AND '20210131' THEN 'outside_period'
            WHEN sid IS NULL THEN 'missing_session_id'
        END AS reason
    FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid FROM ga_events)
) WHERE reason IS NOT NULL
