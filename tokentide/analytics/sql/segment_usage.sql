WITH events AS ${stored_events}, logins AS (
    SELECT session_id, subscription_tier, device_type, country_code FROM events
    WHERE event_type = 'user_login' AND login_status = 'success'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id, event_date) = 1
), attributed AS (
    FROM (SELECT * EXCLUDE (subscription_tier, device_type, country_code) FROM events)
    LEFT JOIN logins USING (session_id)
    WHERE event_type IN ('prompt_submitted', 'model_response')
)
SELECT dimension, segment, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (event_type = 'prompt_submitted') AS prompts,
    count(*) FILTER (event_type = 'model_response') AS responses,
    coalesce(sum(prompt_token_count) FILTER (event_type = 'model_response'), 0)::BIGINT AS input_tokens,
    coalesce(sum(response_token_count) FILTER (event_type = 'model_response'), 0)::BIGINT AS output_tokens,
    coalesce(sum(cost), 0)::DOUBLE AS cost_usd
FROM attributed UNPIVOT INCLUDE NULLS (segment FOR dimension IN (subscription_tier, device_type, country_code))
GROUP BY ALL
