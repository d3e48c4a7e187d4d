SELECT *, lag(model_version) OVER releases AS previous_version,
    lag(success_rate_pct) OVER releases AS previous_success_rate_pct,
    median_latency_ms - lag(median_latency_ms) OVER releases AS latency_change_ms
FROM (SELECT model_id, model_version, min(event_date) AS first_day, count(*) AS responses,
          100 * count(*) FILTER (status = 'success') / count(*) AS success_rate_pct,
          quantile_disc(total_latency_ms, 0.5) FILTER (status = 'success') AS median_latency_ms
      FROM (SELECT DISTINCT * FROM legacy_events)
      WHERE event_type = 'model_response' AND model_id IS NOT NULL AND model_version IS NOT NULL GROUP BY ALL)
WINDOW releases AS (PARTITION BY model_id ORDER BY first_day, model_version)
