WITH {period_events},
t AS (
    SELECT count(session_id) - count(DISTINCT session_id) AS duplicate_session_ids,
           count(*) FILTER (WHERE user_pseudo_id IS NULL) AS missing_user,
           count(*) FILTER (WHERE session_id IS NULL) AS missing_session_id,
           count(*) FILTER (WHERE session_duration_seconds < 0) AS negative_durations
    FROM sessions
)
UNPIVOT (SELECT CAST(COLUMNS(*) AS BIGINT) FROM t) ON COLUMNS(*) INTO NAME metric VALUE value
