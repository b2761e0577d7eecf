WITH {period_events},
attributed AS (
    SELECT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS ga_session_id,
           coalesce(traffic_source.source, '(direct)') AS source, coalesce(traffic_source.medium, '(none)') AS medium
    FROM ga_events
    WHERE event_date BETWEEN '20201101' AND '20210131' AND ga_session_id IS NOT NULL
      AND (traffic_source.source IS NOT NULL OR traffic_source.medium IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id, ga_session_id
        ORDER BY event_timestamp, device.category NULLS FIRST, device.operating_system NULLS FIRST, geo.country NULLS FIRST,
                 source, medium, coalesce(traffic_source.name, '(not set)')) = 1
),
snapshots AS (
    SELECT user_pseudo_id, first_source, first_medium FROM user_profiles
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id
        ORDER BY snapshot_date DESC, last_active_timestamp DESC, lifetime_sessions DESC, lifetime_revenue_usd DESC NULLS LAST,
                 device_category NULLS FIRST, country NULLS FIRST, first_source NULLS FIRST, first_medium NULLS FIRST) = 1
),
labels AS (
    SELECT s.user_pseudo_id, s.ga_session_id, s.traffic_source || ' / ' || s.traffic_medium AS recorded_label,
        CASE WHEN a.source IS NOT NULL THEN a.source || ' / ' || a.medium
             ELSE coalesce(p.first_source, '(direct)') || ' / ' || coalesce(p.first_medium, '(none)') END AS repaired_label,
        CASE WHEN a.source IS NOT NULL THEN 'session'
             WHEN p.first_source IS NOT NULL OR p.first_medium IS NOT NULL THEN 'profile' ELSE 'none' END AS basis
    FROM sessions s
    LEFT JOIN attributed a ON a.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND a.ga_session_id = s.ga_session_id
    LEFT JOIN snapshots p ON p.user_pseudo_id = s.user_pseudo_id
)
SELECT *, recorded_label <> repaired_label AS changed FROM labels
