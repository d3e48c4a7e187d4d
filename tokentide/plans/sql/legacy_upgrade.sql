SELECT event_id, event_type, make_timestamp(epoch_us(ts)) AS event_timestamp, event_date, '2.0' AS schema_version,
    user_id, session_id, conversation_id,
    CASE WHEN event_type = 'user_login' THEN subscription_tier END AS subscription_tier,
    CASE WHEN event_type = 'user_login' THEN device_type END AS device_type,
    CASE WHEN event_type = 'user_login' THEN device_os END AS device_os,
    CASE WHEN event_type = 'user_login' THEN country_code END AS country_code,
    login_status, failure_reason, prompt_length_chars AS prompt_char_count,
    coalesce(prompt_length_tokens, input_tokens) AS prompt_token_count,
    CASE WHEN event_type = 'prompt_submitted' THEN coalesce((
        SELECT min(answer.prompt_category) FROM legacy_events AS answer
        WHERE answer.event_type = 'model_response' AND answer.prompt_event_id = archived.event_id), 'unknown')
        END AS prompt_category,
    model_provider, model_id AS model_name, status, error_code, output_tokens AS response_token_count,
    total_latency_ms, model_inference_ms AS inference_latency_ms, queue_wait_ms, time_to_first_token_ms,
    CASE WHEN event_type = 'model_response' THEN round(0.001 * (
        input_tokens * input_usd_per_1k::DECIMAL(12, 6) + output_tokens * output_usd_per_1k::DECIMAL(12, 6)), 6)::DOUBLE
        END AS estimated_cost_usd,
    server_id, server_region, server_instance_type, response_event_id AS response_id, feedback_type,
    NULL::VARCHAR AS feedback_category, feedback_rating AS rating_value, close_reason, total_turns AS turn_count,
    conversation_duration_seconds
FROM (SELECT DISTINCT * FROM legacy_events) AS archived LEFT JOIN model_prices ON model_prices.model_name = model_id
