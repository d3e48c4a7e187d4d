SELECT time_bucket(INTERVAL 15 MINUTES, event_timestamp) - to_minutes(15 * back) AS window_start, model_name,
    count(*) AS responses, count(*) FILTER (status != 'success') AS failures,
    avg(total_latency_ms) AS avg_latency_ms, max(total_latency_ms) AS max_latency_ms,
    failures >= greatest(2, 0.3 * responses) AS alert
FROM ${timely_events}, range(4) AS slides (back) WHERE event_type = 'model_response' GROUP BY window_start, model_name
