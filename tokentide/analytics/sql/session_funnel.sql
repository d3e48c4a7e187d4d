WITH RECURSIVE steps AS (
    SELECT *, CASE WHEN event_type = 'user_login' AND login_status = 'success' THEN 1
                   WHEN event_type = 'conversation_started' THEN 2 WHEN event_type = 'prompt_submitted' THEN 3
                   WHEN event_type = 'model_response' AND status = 'success' THEN 4
                   WHEN event_type = 'feedback' THEN 5 END AS step
    FROM ${stored_events} WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
), reached AS (
    (SELECT session_id, subscription_tier, step, event_timestamp AS since FROM steps WHERE step = 1
     QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id NULLS FIRST, event_date) = 1)
    UNION ALL
    SELECT reached.session_id, reached.subscription_tier, steps.step, min(event_timestamp)
    FROM reached JOIN steps
        ON steps.session_id = reached.session_id AND steps.step = reached.step + 1 AND event_timestamp >= since
    GROUP BY ALL
)
SELECT subscription_tier, stage_no::INT AS stage_no, ['login', 'start', 'prompt', 'answer', 'feedback'][stage_no]
    AS stage,
    count(*) FILTER (step = stage_no) AS session_count,
    100 * session_count / nullif(lag(session_count) OVER (PARTITION BY subscription_tier ORDER BY stage_no), 0)
        AS conversion_pct
FROM reached, range(1, 6) AS stages (stage_no) GROUP BY subscription_tier, stage_no
