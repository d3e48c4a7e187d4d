SELECT hour(event_timestamp)::INT AS hour, dayofweek(event_timestamp)::INT AS day_of_week,
    quantile_disc(total_latency_ms, 0.95)::DOUBLE AS p95_latency, count(*) AS sample_count
FROM ${stored_events} WHERE event_type = 'model_response' AND event_date BETWEEN '2026-03-01' AND '2026-04-16'
GROUP BY ALL ORDER BY day_of_week, hour
