SELECT * EXCLUDE (cost, rating) FROM ${stored_events}
ORDER BY event_timestamp DESC NULLS LAST, event_id NULLS FIRST, event_date LIMIT 100
