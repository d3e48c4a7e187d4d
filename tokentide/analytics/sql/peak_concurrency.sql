WITH sessions AS (
    SELECT min(event_timestamp) AS opened, max(event_timestamp) AS closed FROM ${stored_events}
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type != 'feedback' GROUP BY session_id
), open_in_hour AS (
    SELECT *, unnest(generate_series(date_trunc('hour', opened), closed, INTERVAL 1 HOUR)) AS hour_start FROM sessions
)
SELECT hour_start, count(*) AS open_sessions, count(*) FILTER (opened >= hour_start) AS started_sessions,
    max((SELECT count(*) FROM open_in_hour AS other
         WHERE other.hour_start = own.hour_start
           AND greatest(own.opened, own.hour_start) BETWEEN other.opened AND other.closed)) AS peak_sessions
FROM open_in_hour AS own GROUP BY hour_start
