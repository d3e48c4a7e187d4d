WITH cells AS (
    SELECT server_region, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS responses,
        quantile_disc(total_latency_ms, 0.5) AS median_ms
    FROM ${stored_events}
    WHERE event_type = 'model_response' AND status = 'success'
      AND event_timestamp IS NOT NULL AND server_region IS NOT NULL AND total_latency_ms IS NOT NULL
    GROUP BY ALL
), based AS (
    SELECT *, quantile_disc(median_ms, 0.5) OVER (PARTITION BY server_region, hour(hour_start)) AS baseline_ms
    FROM cells
)
SELECT *, quantile_disc(abs(median_ms - baseline_ms), 0.5) OVER peers AS spread_ms,
    (median_ms - baseline_ms) / spread_ms AS score
FROM based WINDOW peers AS (PARTITION BY server_region, hour(hour_start))
QUALIFY count(*) OVER peers >= 5 AND spread_ms > 0 AND score > 5
