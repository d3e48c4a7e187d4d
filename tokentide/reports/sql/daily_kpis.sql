WITH models AS (
    SELECT event_date, sum(invocation_count)::BIGINT AS total_invocations,
        sum(total_cost_usd::DECIMAL(18, 4))::DOUBLE AS total_cost_usd,
        avg(avg_latency_ms) AS avg_latency, avg(success_rate_pct) AS avg_success_rate
    FROM ${model_perf} GROUP BY ALL
), feedback AS (
    SELECT event_date, avg(avg_rating) AS avg_rating, sum(count)::BIGINT AS total_feedback
    FROM ${feedback_summary} GROUP BY ALL
)
SELECT models.*, avg_rating, total_feedback, total_conversations_started
FROM models LEFT JOIN feedback USING (event_date) LEFT JOIN ${conversation_stats} USING (event_date)
WHERE event_date BETWEEN '2026-03-01' AND '2026-04-16' ORDER BY event_date
