WITH {period_events},
pairs AS (SELECT traffic_source, traffic_medium, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users
          FROM sessions GROUP BY ALL),
exact AS (SELECT DISTINCT source, medium, channel_group FROM channel_map),
near AS (SELECT lower(trim(source)) AS s, lower(trim(medium)) AS m, min(channel_group) AS g FROM channel_map GROUP BY ALL)
SELECT p.traffic_source, p.traffic_medium, p.sessions, p.users, e.channel_group IS NOT NULL AS mapped,
       coalesce(e.channel_group, 'Other identified') AS channel_group,
       CASE WHEN e.channel_group IS NULL THEN n.g END AS near_match_group
FROM pairs p
LEFT JOIN exact e ON p.traffic_source = e.source AND p.traffic_medium = e.medium
LEFT JOIN near n ON lower(trim(p.traffic_source)) = n.s AND lower(trim(p.traffic_medium)) = n.m
