WITH events AS (FROM ${stored_events} WHERE event_date BETWEEN '2026-03-01' AND '2026-04-16')
SELECT CASE WHEN response.total_latency_ms < 500 THEN 'Fast (<500ms)'
            WHEN response.total_latency_ms < 1500 THEN 'Medium (500ms-1.5s)' ELSE 'Slow (>1.5s)' END AS latency_bucket,
    coalesce(round(avg(feedback.rating)::DECIMAL(38, 9), 2), 0)::DOUBLE AS avg_rating,
    count(feedback.rating) AS sample_count,
    round(avg(response.total_latency_ms)::DECIMAL(38, 9), 1)::DOUBLE AS avg_latency_ms
FROM events AS response
LEFT JOIN events AS feedback ON feedback.event_type = 'feedback' AND feedback.response_id = response.event_id
WHERE response.event_type = 'model_response' GROUP BY ALL ORDER BY avg_rating DESC, latency_bucket
