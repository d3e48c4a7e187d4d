SELECT event_date, NOT bool_or(fate = 'kept') AS is_empty, event_date = max(event_date) OVER () AS is_latest,
    count(*) FILTER (fate = 'kept' AND event_type = 'conversation_started') AS total_conversations_started
FROM ${checked_bronze} GROUP BY event_date ORDER BY event_date
