SELECT count(*) FILTER (event_type = 'conversation_started') AS total_conversations_started,
    count(*) FILTER (is_close) AS total_conversations_closed,
    round(avg(turn_count) FILTER (is_close)::DECIMAL(38, 9), 1)::DOUBLE AS avg_turns,
    max(turn_count) FILTER (is_close) AS max_turns,
    round(avg(conversation_duration_seconds) FILTER (is_close)::DECIMAL(38, 9), 1)::DOUBLE AS avg_duration_seconds,
    max(conversation_duration_seconds) FILTER (is_close) AS max_duration_seconds,
    round((100 * count(*) FILTER (is_close AND close_reason = 'user_closed')
           / nullif(total_conversations_closed, 0))::DECIMAL(38, 9), 2)::DOUBLE AS user_closed_pct,
    event_date
FROM (SELECT *, event_type = 'conversation_closed' AS is_close FROM silver_events) GROUP BY event_date
