WITH entries AS (
    SELECT r.row_id, e.pos, e.entry
    FROM (SELECT row_number() OVER () AS row_id, event_params FROM ga_events) r,
         LATERAL (SELECT unnest(generate_series(1, len(r.event_params))) AS pos,
                         unnest(r.event_params) AS entry) e
),
per_row AS (
    SELECT row_id, entry.key AS key, count(*) AS n,
           count(entry.value.string_value) AS s, count(entry.value.int_value) AS i,
           count(entry.value.float_value) AS f, count(entry.value.double_value) AS d
    FROM entries GROUP BY row_id, entry.key
)
SELECT key, count(*) AS events_with_key, sum(n) AS entries, sum(s) AS string_values, sum(i) AS int_values,
       sum(f) AS float_values, sum(d) AS double_values
FROM per_row GROUP BY key
