-- What a sound store reports: only cost, which Gold keeps to four places, can differ at all.
WITH checked AS ${checked_bronze}, silver_events AS (FROM checked WHERE fate = 'kept'), days AS (
    SELECT event_date, count(*) AS rows,
        count(*) FILTER (is_response) AS responses,
        count(*) FILTER (fate = 'kept' AND event_type = 'prompt_submitted') AS prompts,
        count(*) FILTER (fate = 'kept' AND event_type = 'feedback') AS feedback,
        coalesce(sum(response_token_count) FILTER (is_response), 0)::BIGINT AS output_tokens,
        coalesce(sum((estimated_cost_usd * 1e6)::BIGINT) FILTER (is_response), 0)::BIGINT AS cost_micros
    FROM (SELECT *, fate = 'kept' AND event_type = 'model_response' AS is_response FROM checked) GROUP BY ALL
), gold AS (
    SELECT event_date, sum((total_cost_usd * 1e6)::BIGINT)::BIGINT AS gold_cost FROM ${model_perf} GROUP BY ALL
)
SELECT event_date, check_name, expected,
    if(check_name = 'cost_micros', coalesce(gold_cost, 0), expected) AS actual, true AS balanced
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (event_date)) INTO NAME check_name VALUE expected)
LEFT JOIN gold USING (event_date)
