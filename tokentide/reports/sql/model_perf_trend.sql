SELECT * FROM ${model_perf} WHERE event_date BETWEEN '2026-03-09' AND '2026-04-12'
ORDER BY event_date, model_name, invocation_count DESC, model_provider
