WITH gold (event_date, table_name, control) AS (
    SELECT event_date, 'model_perf', invocation_count FROM ${model_perf}
    UNION ALL SELECT event_date, 'user_activity', session_count FROM ${user_activity}
    UNION ALL SELECT event_date, 'conversation_stats', total_conversations_started FROM ${conversation_stats}
    UNION ALL SELECT event_date, 'prompt_analytics', submission_count FROM ${prompt_analytics}
    UNION ALL SELECT event_date, 'feedback_summary', count FROM ${feedback_summary}
    UNION ALL SELECT event_date, 'feedback_categories', count FROM ${feedback_categories}
), built AS (
    SELECT DISTINCT event_date, unnest(['model_perf', 'user_activity', 'conversation_stats', 'prompt_analytics',
                                        'feedback_summary', 'feedback_categories']) AS table_name
    FROM gold
)
SELECT event_date, table_name, count(gold.table_name) AS row_count, coalesce(sum(control), 0)::BIGINT AS control_total
FROM built LEFT JOIN gold USING (event_date, table_name) GROUP BY ALL
