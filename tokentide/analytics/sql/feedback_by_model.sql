WITH events AS ${first_deliveries}
SELECT response.model_name, count(DISTINCT response.event_id) AS responses,
    count(DISTINCT feedback.response_id) AS responses_with_feedback,
    100 * responses_with_feedback / responses AS feedback_rate_pct,
    count(feedback.event_id) AS feedback_count, count(feedback.rating) AS rating_count, avg(feedback.rating)
        AS avg_rating
FROM events AS response
LEFT JOIN events AS feedback ON feedback.event_type = 'feedback' AND feedback.response_id = response.event_id
WHERE response.event_type = 'model_response' GROUP BY response.model_name
