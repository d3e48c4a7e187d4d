-- One row per event type and field: whether it is required, its kind and the values it allows.
WITH own (event_type, required, optional) AS (VALUES
    ('user_login',
        ['user_id', 'subscription_tier', 'device_type', 'device_os', 'country_code', 'login_status'],
        ['session_id', 'failure_reason']),
    ('conversation_started',
        ['user_id', 'session_id', 'conversation_id', 'subscription_tier'],
        []),
    ('prompt_submitted',
        ['user_id', 'session_id', 'conversation_id', 'prompt_char_count', 'prompt_token_count',
            'prompt_category'],
        []),
    ('model_response',
        ['user_id', 'session_id', 'conversation_id', 'model_provider', 'model_name', 'status',
            'prompt_token_count', 'response_token_count', 'total_latency_ms', 'inference_latency_ms',
            'queue_wait_ms', 'time_to_first_token_ms', 'estimated_cost_usd'],
        ['error_code', 'server_id', 'server_region', 'server_instance_type']),
    ('feedback',
        ['user_id', 'session_id', 'conversation_id', 'response_id', 'feedback_type'],
        ['feedback_category', 'rating_value']),
    ('conversation_closed',
        ['user_id', 'session_id', 'conversation_id', 'close_reason', 'turn_count',
            'conversation_duration_seconds'],
        [])
), enums (field_name, allowed) AS (VALUES
    ('event_type', ['user_login', 'conversation_started', 'prompt_submitted', 'model_response', 'feedback',
        'conversation_closed']),
    ('subscription_tier', ['free', 'pro', 'enterprise']),
    ('device_type', ['mobile', 'desktop', 'tablet', 'api']),
    ('device_os', ['android', 'ios', 'windows', 'macos', 'linux', 'other']),
    ('login_status', ['success', 'failure', 'locked', 'mfa_timeout', 'server_error']),
    ('failure_reason', ['invalid_password', 'account_not_found', 'account_locked', 'mfa_timeout', 'mfa_invalid',
        'session_expired', 'server_error', 'unknown']),
    ('prompt_category', ['coding', 'writing', 'math', 'research', 'summarization', 'translation', 'reasoning',
        'conversation', 'unknown']),
    ('model_provider', ['local', 'api']),
    ('status', ['success', 'error', 'timeout', 'rate_limited']),
    ('error_code', ['MODEL_TIMEOUT', 'MODEL_OVERLOADED', 'GPU_OOM', 'INVALID_PROMPT', 'SAFETY_FILTER',
        'CONTEXT_LENGTH_EXCEEDED', 'NETWORK_ERROR', 'INTERNAL_ERROR']),
    ('feedback_type', ['thumbs_up', 'thumbs_down', 'star_rating', 'text', 'report']),
    ('feedback_category', ['accuracy', 'tone', 'speed', 'relevance', 'helpfulness']),
    ('close_reason', ['user_closed', 'timeout', 'system_error', 'max_turns_reached'])
), fields AS (
    SELECT event_type, field_name, list_contains(required, field_name) AS is_required
    FROM own, unnest(['event_id', 'event_type', 'event_timestamp', 'event_date', 'schema_version']
                     || required || optional) AS names (field_name)
)
SELECT fields.*, allowed,
    CASE WHEN field_name = 'event_timestamp' THEN 'timestamp'
         WHEN field_name IN ('estimated_cost_usd',
            'prompt_char_count', 'prompt_token_count', 'response_token_count', 'total_latency_ms',
                'inference_latency_ms', 'queue_wait_ms', 'time_to_first_token_ms', 'rating_value', 'turn_count',
                'conversation_duration_seconds') THEN 'number'
         ELSE 'text' END AS kind
FROM fields LEFT JOIN enums USING (field_name)
