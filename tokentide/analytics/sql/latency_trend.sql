SELECT DISTINCT model_name, event_day, count(*) OVER same_day AS responses,
    avg(total_latency_ms) OVER same_day AS avg_latency_ms,
    avg(total_latency_ms) OVER (PARTITION BY model_name ORDER BY event_day RANGE INTERVAL 6 DAYS PRECEDING)
        AS avg_latency_7d_ms,
    CASE WHEN min(event_day) OVER model < max(event_day) OVER model
         THEN regr_slope(total_latency_ms, event_day - DATE '2026-01-01') OVER model END AS slope_ms_per_day
FROM (SELECT *, event_timestamp::DATE AS event_day FROM ${stored_events})
WHERE event_type = 'model_response' AND status = 'success' AND event_day IS NOT NULL AND total_latency_ms IS NOT NULL
WINDOW model AS (PARTITION BY model_name), same_day AS (PARTITION BY model_name, event_day)
