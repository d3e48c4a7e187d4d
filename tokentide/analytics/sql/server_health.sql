SELECT dimension, segment, count(*) AS responses, count(*) FILTER (status = 'error') AS errors,
    count(*) FILTER (status = 'timeout') AS timeouts, count(*) FILTER (status = 'rate_limited') AS rate_limited,
    100 * errors / responses AS error_rate_pct, 100 * (errors + timeouts + rate_limited) / responses
        AS failure_rate_pct,
    avg(queue_wait_ms) AS avg_queue_ms, avg(inference_latency_ms) AS avg_inference_ms,
    quantile_disc(total_latency_ms, 0.95) AS p95_latency_ms
FROM silver_events UNPIVOT INCLUDE NULLS (segment FOR dimension IN (server_id, server_region, server_instance_type))
WHERE event_type = 'model_response' GROUP BY dimension, segment
