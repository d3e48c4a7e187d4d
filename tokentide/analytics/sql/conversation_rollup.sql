SELECT * EXCLUDE (last_mark), coalesce(last_mark[1] = 'conversation_closed', false) AS completed,
    CASE WHEN completed THEN last_mark[2] END AS close_reason
FROM (
    SELECT conversation_id, min(user_id) AS user_id, count(DISTINCT session_id) AS session_count,
        min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
        count(*) FILTER (event_type = 'prompt_submitted') AS prompts,
        count(*) FILTER (event_type = 'model_response') AS responses,
        count(*) FILTER (event_type = 'model_response' AND status != 'success') AS failed_responses,
        count(*) FILTER (event_type = 'feedback') AS feedback_count,
        coalesce(sum(prompt_token_count) FILTER (event_type = 'model_response'), 0)::BIGINT AS input_tokens,
        coalesce(sum(response_token_count) FILTER (event_type = 'model_response'), 0)::BIGINT AS output_tokens,
        coalesce(sum(cost), 0)::DOUBLE AS cost_usd,
        last([event_type, close_reason] ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST, event_date)
            FILTER (event_type IN ('conversation_started', 'conversation_closed')) AS last_mark
    FROM ${stored_events} WHERE conversation_id IS NOT NULL GROUP BY conversation_id
)
