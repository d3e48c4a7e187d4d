WITH loaded AS (
    WITH bronze_events AS ${landing_to_bronze} FROM ${bronze_to_silver}
), restored AS (
    WITH quarantine_files AS ${landing_quarantine}, bronze_events AS (SELECT * EXCLUDE (repair) FROM ${mended_files})
    FROM ${bronze_to_silver}
)
SELECT event_date, event_id, origin, event_type, event_timestamp, user_id, subscription_tier,
    prompt_char_count, total_latency_ms, estimated_cost_usd
FROM (SELECT *, 1 AS stage, 'loaded' AS origin FROM loaded
      UNION ALL BY NAME SELECT *, 2 AS stage, 'restored' AS origin FROM restored
      UNION ALL BY NAME SELECT *, 3 AS stage, 'merged' AS origin FROM ${bronze_to_silver})
QUALIFY stage = min(stage) OVER (PARTITION BY event_date, event_id)
