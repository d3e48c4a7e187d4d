SELECT model_name, hour(event_timestamp)::INT AS hour, count(*) AS responses,
    avg(total_latency_ms) AS avg_latency_ms, avg(queue_wait_ms) AS avg_queue_ms,
    avg(inference_latency_ms) AS avg_inference_ms,
    avg(total_latency_ms - queue_wait_ms - inference_latency_ms) AS avg_overhead_ms,
    avg(total_latency_ms) / nullif(any_value(usual), 0) AS slowdown
FROM (SELECT *, avg(total_latency_ms) OVER (PARTITION BY model_name) AS usual FROM ${stored_events}
      WHERE event_type = 'model_response' AND status = 'success' AND event_timestamp IS NOT NULL
        AND total_latency_ms + queue_wait_ms + inference_latency_ms IS NOT NULL)
GROUP BY ALL
