WITH gold (event_date, table_name, label, model_provider, sort_value) AS (
    SELECT event_date, 'model_perf', model_name, model_provider, invocation_count::DOUBLE FROM ${model_perf}
    UNION ALL SELECT event_date, 'user_activity', user_id, NULL, total_cost_usd FROM ${user_activity}
    UNION ALL SELECT event_date, 'conversation_stats', NULL, NULL, total_conversations_started
        FROM ${conversation_stats}
    UNION ALL SELECT event_date, 'prompt_analytics', prompt_category, NULL, submission_count FROM ${prompt_analytics}
    UNION ALL SELECT event_date, 'feedback_summary', feedback_type, NULL, count FROM ${feedback_summary}
    UNION ALL SELECT event_date, 'feedback_categories', feedback_category, NULL, count FROM ${feedback_categories}
)
SELECT event_date, table_name,
    IF(row_count = 0, 0, row_number() OVER (PARTITION BY event_date, table_name
        ORDER BY sort_value DESC NULLS LAST, label NULLS FIRST, model_provider NULLS FIRST)) AS row_no,
    label, model_provider, sort_value
FROM ${silver_to_gold} LEFT JOIN gold USING (event_date, table_name)
