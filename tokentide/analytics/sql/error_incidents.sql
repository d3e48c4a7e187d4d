WITH responses AS (
    SELECT *, date_trunc('hour', event_timestamp) AS hour, status != 'success' AS failed FROM ${stored_events}
    WHERE event_type = 'model_response' AND event_timestamp IS NOT NULL AND server_region IS NOT NULL
), bad AS (
    SELECT server_region, hour,
        coalesce(hour > lag(hour) OVER (PARTITION BY server_region ORDER BY hour) + INTERVAL 4 HOURS, true) AS opens
    FROM responses GROUP BY server_region, hour
    HAVING count(*) FILTER (failed) >= greatest(2, 0.3 * count(*))
), held AS (
    FROM responses JOIN (
        SELECT *, max(hour) FILTER (opens) OVER (PARTITION BY server_region ORDER BY hour) AS started_at FROM bad
    ) USING (server_region, hour)
)
SELECT server_region, started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(DISTINCT hour) AS bad_hours,
    count(*) AS responses, count(*) FILTER (failed) AS failures, count(DISTINCT user_id) FILTER (failed)
        AS affected_users,
    first(error_code ORDER BY code_count DESC, error_code) FILTER (failed AND error_code IS NOT NULL) AS top_error_code
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY server_region, started_at,
    error_code) AS code_count FROM held)
GROUP BY server_region, started_at
