SELECT user_id,
    nullif(count(*) FILTER (event_type = 'user_login'), 0) AS login_count,
    CASE WHEN login_count > 0 THEN count(*) FILTER (event_type = 'user_login' AND login_status = 'success')
         END AS successful_logins,
    nullif(count(*) FILTER (event_type = 'model_response'), 0) AS total_requests,
    sum(prompt_token_count) FILTER (event_type = 'model_response')::BIGINT AS total_input_tokens,
    sum(response_token_count) FILTER (event_type = 'model_response')::BIGINT AS total_output_tokens,
    round(sum(cost), 4)::DOUBLE AS total_cost_usd,
    round(avg(total_latency_ms) FILTER (event_type = 'model_response')::DECIMAL(38, 9), 1)::DOUBLE AS avg_latency_ms,
    nullif(count(*) FILTER (event_type = 'prompt_submitted'), 0) AS prompt_count,
    round(avg(prompt_char_count) FILTER (event_type = 'prompt_submitted')::DECIMAL(38, 9), 1)::DOUBLE
        AS avg_prompt_length,
    nullif(count(DISTINCT session_id), 0) AS session_count,
    nullif(count(*) FILTER (event_type = 'conversation_started'), 0) AS conversation_count,
    last(subscription_tier ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST)
        FILTER (event_type = 'user_login' AND login_status = 'success') AS subscription_tier,
    event_date
FROM ${stored_events} GROUP BY event_date, user_id
