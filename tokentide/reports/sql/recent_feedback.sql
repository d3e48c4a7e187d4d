SELECT event_id, event_type, event_timestamp, event_date, schema_version, user_id, session_id, conversation_id,
    response_id, feedback_type, feedback_category, rating_value
FROM ${stored_events} WHERE event_type = 'feedback'
ORDER BY event_timestamp DESC NULLS LAST, event_id NULLS FIRST, event_date LIMIT 100
