WITH bronze_events AS ${landing_to_bronze}, checked AS ${checked_bronze},
silver_events AS (FROM checked WHERE fate = 'kept'),
files AS (
    SELECT event_date, count(*) AS landed, count(quarantine_reason) AS refused FROM ${screened_files} GROUP BY ALL
), fates AS (
    SELECT event_date,
        count(*) FILTER (fate = 'duplicate') AS duplicates,
        count(*) FILTER (fate NOT IN ('kept', 'duplicate')) AS rejects,
        count(*) FILTER (fate = 'kept') AS kept,
        count(DISTINCT user_id) FILTER (fate = 'kept') AS user_count,
        count(*) FILTER (fate = 'kept' AND event_type = 'model_response') AS total_invocations,
        count(*) FILTER (fate = 'kept' AND event_type = 'prompt_submitted') AS total_prompts,
        count(*) FILTER (fate = 'kept' AND event_type = 'feedback') AS total_feedback,
        count(*) FILTER (fate = 'kept' AND event_type = 'conversation_started') AS total_conversations_started
    FROM checked GROUP BY ALL
), costs AS (
    SELECT event_date, sum(total_cost_usd::DECIMAL(18, 4))::DOUBLE AS cost FROM ${model_perf} GROUP BY ALL
)
SELECT event_date, landed AS landing_files, refused AS quarantined_files, landed - refused AS bronze_rows,
    coalesce(duplicates, 0) AS duplicates_dropped, coalesce(rejects, 0) AS rejected_rows,
    coalesce(kept, 0) AS silver_rows, user_count, total_invocations,
    CASE WHEN landed > refused THEN coalesce(cost, 0) END AS total_cost_usd,
    total_prompts, total_feedback, total_conversations_started
FROM files LEFT JOIN fates USING (event_date) LEFT JOIN costs USING (event_date)
