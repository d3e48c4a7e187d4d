WITH rebuilt AS (
    SELECT DISTINCT event_date FROM bronze_events WHERE event_date IN ('2026-03-14', '2026-03-22', '2026-04-08')
), final AS (
    SELECT * EXCLUDE (event_timestamp) FROM silver_events ANTI JOIN rebuilt USING (event_date)
    UNION ALL BY NAME FROM ${bronze_to_silver} SEMI JOIN rebuilt USING (event_date)
    UNION ALL BY NAME FROM rebuilt
)
SELECT event_date, event_date IN (FROM rebuilt) AS rebuilt, count(event_type) AS silver_rows,
    count(DISTINCT [model_name, model_provider]) FILTER (event_type = 'model_response') AS model_perf_rows,
    count(DISTINCT user_id) AS user_activity_rows,
    count(*) FILTER (event_type = 'model_response') AS total_invocations,
    count(*) FILTER (event_type = 'prompt_submitted') AS total_prompts,
    count(*) FILTER (event_type = 'feedback') AS total_feedback
FROM final GROUP BY event_date
