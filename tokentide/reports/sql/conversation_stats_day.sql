SELECT * FROM ${conversation_stats} WHERE event_date = (SELECT max(event_date) FROM silver_events)
