WITH logins AS (
    SELECT *,
        lag(login_status) OVER history != 'success'
            AND lag(event_timestamp) OVER history >= event_timestamp - INTERVAL 600 SECONDS AS continues,
        lead(login_status) OVER history = 'success'
            AND lead(event_timestamp) OVER history <= event_timestamp + INTERVAL 600 SECONDS AS precedes_success
    FROM ${first_deliveries} WHERE event_type = 'user_login' AND event_timestamp IS NOT NULL
        AND login_status IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
), failures AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id)
        AS streak_no
    FROM logins WHERE login_status != 'success'
)
SELECT user_id, first(event_id ORDER BY event_timestamp, event_id) AS first_event_id,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS attempts,
    count(*) FILTER (login_status = 'locked') AS locked_attempts, bool_or(precedes_success IS TRUE) AS then_succeeded
FROM failures GROUP BY user_id, streak_no HAVING attempts >= 3
