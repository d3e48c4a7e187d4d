WITH events AS ${first_deliveries}, traced AS (
    SELECT feedback.rating, (
        SELECT prompt.prompt_category FROM events AS prompt
        WHERE prompt.event_type = 'prompt_submitted' AND prompt.conversation_id = response.conversation_id
          AND prompt.event_timestamp <= response.event_timestamp
        ORDER BY prompt.event_timestamp DESC, prompt.event_id DESC LIMIT 1) AS prompt_category
    FROM events AS response JOIN events AS feedback ON feedback.response_id = response.event_id
    WHERE response.event_type = 'model_response' AND feedback.event_type = 'feedback'
)
SELECT prompt_category, count(*) AS feedback_count, count(rating) AS rating_count,
    count(*) FILTER (rating <= 2) AS negative_count, avg(rating) AS avg_rating
FROM traced GROUP BY ALL
