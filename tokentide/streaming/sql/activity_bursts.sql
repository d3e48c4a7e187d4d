WITH marked AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                                + INTERVAL 30 MINUTES AS after_gap
    FROM ${timely_events}
)
SELECT user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'prompt_submitted') AS prompts, coalesce(sum(cost), 0)::DOUBLE AS cost_usd
FROM (SELECT *,
    count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS burst_no FROM marked)
GROUP BY user_id, burst_no
