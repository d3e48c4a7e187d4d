SELECT event_date, count(*) AS rows_in,
    count(*) FILTER (fate = 'duplicate') AS duplicates_dropped,
    count(*) FILTER (fate = 'invalid_enum') AS enum_rejects,
    count(*) FILTER (fate = 'missing_required') AS required_rejects,
    count(*) FILTER (fate = 'kept') AS rows_out,
    count(*) FILTER (fate = 'kept' AND event_type = 'user_login') AS logins,
    count(*) FILTER (fate = 'kept' AND event_type = 'conversation_started') AS starts,
    count(*) FILTER (fate = 'kept' AND event_type = 'prompt_submitted') AS prompts,
    count(*) FILTER (fate = 'kept' AND event_type = 'model_response') AS responses,
    count(*) FILTER (fate = 'kept' AND event_type = 'feedback') AS feedback_events,
    count(*) FILTER (fate = 'kept' AND event_type = 'conversation_closed') AS closes
FROM ${checked_bronze} GROUP BY event_date
