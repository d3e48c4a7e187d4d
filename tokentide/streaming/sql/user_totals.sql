SELECT user_id, count(*) AS event_count, count(*) FILTER (event_type = 'model_response') AS requests,
    coalesce(sum(prompt_token_count) FILTER (event_type = 'model_response'), 0)::BIGINT AS input_tokens,
    coalesce(sum(response_token_count) FILTER (event_type = 'model_response'), 0)::BIGINT AS output_tokens,
    coalesce(sum(cost), 0)::DOUBLE AS cost_usd,
    min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
    last(subscription_tier ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST, event_date)
        FILTER (event_type = 'user_login' AND login_status = 'success') AS subscription_tier
FROM ${stored_events} GROUP BY user_id
