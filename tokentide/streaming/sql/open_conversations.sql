WITH events AS (FROM ${stored_events} WHERE conversation_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT conversation_id, max(event_timestamp) FILTER (event_type = 'conversation_started') AS opened_at,
    max(event_timestamp) AS last_event_at, count(*) FILTER (event_type = 'prompt_submitted') AS prompts,
    coalesce(sum(cost), 0)::DOUBLE AS cost_usd,
    max(event_timestamp) + INTERVAL 24 HOURS < (SELECT max(event_timestamp) FROM events) AS abandoned
FROM events GROUP BY conversation_id
HAVING opened_at > coalesce(max(event_timestamp) FILTER (event_type = 'conversation_closed'), '-infinity')
