SELECT * FROM ${model_perf} WHERE event_date = (SELECT max(event_date) FROM silver_events)
ORDER BY invocation_count DESC, model_name, model_provider
