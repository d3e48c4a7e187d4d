SELECT
    body ->> 'event_id' AS event_id,
    body ->> 'event_type' AS event_type,
    body ->> 'event_timestamp' AS event_timestamp,
    event_date,
    body ->> 'schema_version' AS schema_version,
    body ->> 'user_id' AS user_id,
    body ->> 'session_id' AS session_id,
    body ->> 'conversation_id' AS conversation_id,
    body ->> 'subscription_tier' AS subscription_tier,
    body ->> 'device_type' AS device_type,
    body ->> 'device_os' AS device_os,
    body ->> 'country_code' AS country_code,
    body ->> 'login_status' AS login_status,
    body ->> 'failure_reason' AS failure_reason,
    body ->> 'prompt_char_count' AS prompt_char_count,
    body ->> 'prompt_token_count' AS prompt_token_count,
    body ->> 'prompt_category' AS prompt_category,
    body ->> 'model_provider' AS model_provider,
    body ->> 'model_name' AS model_name,
    body ->> 'status' AS status,
    body ->> 'error_code' AS error_code,
    body ->> 'response_token_count' AS response_token_count,
    body ->> 'total_latency_ms' AS total_latency_ms,
    body ->> 'inference_latency_ms' AS inference_latency_ms,
    body ->> 'queue_wait_ms' AS queue_wait_ms,
    body ->> 'time_to_first_token_ms' AS time_to_first_token_ms,
    body ->> 'estimated_cost_usd' AS estimated_cost_usd,
    body ->> 'server_id' AS server_id,
    body ->> 'server_region' AS server_region,
    body ->> 'server_instance_type' AS server_instance_type,
    body ->> 'response_id' AS response_id,
    body ->> 'feedback_type' AS feedback_type,
    body ->> 'feedback_category' AS feedback_category,
    body ->> 'rating_value' AS rating_value,
    body ->> 'close_reason' AS close_reason,
    body ->> 'turn_count' AS turn_count,
    body ->> 'conversation_duration_seconds' AS conversation_duration_seconds,
    body ->> 'event_date' AS payload_event_date,
    source_file
FROM ${screened_files} WHERE quarantine_reason IS NULL
