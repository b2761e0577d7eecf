WITH events AS (
    SELECT user_pseudo_id AS u, event_name, event_timestamp AS ts,
           (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS s,
           string_split((string_split((list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value, '?'))[1], '#')[1] AS page
    FROM ga_events WHERE event_date BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL
),
views AS (
    SELECT u, s, page, min(ts) AS ts FROM events
    WHERE event_name = 'view_item' AND s IS NOT NULL AND page IS NOT NULL GROUP BY ALL
),
followed AS (
    SELECT *,
        EXISTS (SELECT 1 FROM events c WHERE c.event_name = 'add_to_cart' AND c.u = v.u AND c.s = v.s AND c.ts >= v.ts) AS cart,
        EXISTS (SELECT 1 FROM events c WHERE c.event_name = 'add_to_cart' AND c.u = v.u AND c.s = v.s AND c.ts >= v.ts AND c.page = v.page) AS same_page
    FROM views v
)
SELECT page, count(*) AS view_sessions, count(*) FILTER (WHERE cart) AS cart_sessions,
       count(*) FILTER (WHERE same_page) AS same_page_cart_sessions, count(*) FILTER (WHERE NOT cart) AS lost_sessions,
       100.0 * count(*) FILTER (WHERE cart) / count(*) AS view_to_cart_pct
FROM followed GROUP BY page
