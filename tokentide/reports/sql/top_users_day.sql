SELECT * FROM ${user_activity} WHERE event_date = (SELECT max(event_date) FROM silver_events)
ORDER BY total_cost_usd DESC NULLS LAST, user_id LIMIT 20
