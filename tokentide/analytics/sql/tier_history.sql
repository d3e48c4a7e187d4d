WITH logins AS (
    SELECT *, row_number() OVER history AS login_no,
        subscription_tier IS DISTINCT FROM lag(subscription_tier) OVER history AS changes
    FROM ${stored_events}
    WHERE event_type = 'user_login' AND login_status = 'success'
      AND event_timestamp IS NOT NULL AND subscription_tier IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_timestamp, event_id NULLS FIRST, event_date)
)
SELECT user_id, period_no, subscription_tier, lag(subscription_tier) OVER periods AS previous_tier,
    min(event_timestamp) AS valid_from, lead(min(event_timestamp)) OVER periods AS valid_to, count(*) AS login_count
FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY user_id ORDER BY login_no) AS period_no FROM logins)
GROUP BY user_id, period_no, subscription_tier WINDOW periods AS (PARTITION BY user_id ORDER BY period_no)
