SELECT event_date, event_id, origin, event_type, event_timestamp, user_id, subscription_tier,
    prompt_char_count, total_latency_ms, estimated_cost_usd
FROM (SELECT *, 'stored' AS origin FROM ${stored_events}
      UNION ALL BY NAME SELECT *, 'added' AS origin FROM ${bronze_to_silver})
QUALIFY row_number() OVER (PARTITION BY event_date, event_id ORDER BY origin = 'added') = 1
