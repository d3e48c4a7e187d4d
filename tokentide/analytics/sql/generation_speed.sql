SELECT model_name, server_instance_type,
    quantile_disc(time_to_first_token_ms, 0.5) AS median_ttft_ms,
    quantile_disc(time_to_first_token_ms, 0.95) AS p95_ttft_ms,
    count(*) AS responses,
    1000 * sum(response_token_count) FILTER (is_timed) / sum(inference_latency_ms) FILTER (is_timed)
        AS tokens_per_second
FROM (SELECT *, inference_latency_ms > 0 AND response_token_count IS NOT NULL AS is_timed FROM silver_events)
WHERE event_type = 'model_response' AND status = 'success' GROUP BY ALL
