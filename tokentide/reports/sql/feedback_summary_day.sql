SELECT * FROM ${feedback_summary} WHERE event_date = (SELECT max(event_date) FROM silver_events)
ORDER BY count DESC, feedback_type
