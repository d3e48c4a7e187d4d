WITH events AS ${timely_events}
SELECT feedback.event_date AS feedback_date, feedback.event_id AS feedback_id, response.event_date AS response_date,
    feedback.response_id, response.model_name, response.total_latency_ms, feedback.feedback_type, feedback.rating_value,
    (epoch_us(feedback.event_timestamp) - epoch_us(response.event_timestamp)) // 1000000 AS delay_seconds
FROM events AS feedback JOIN events AS response ON feedback.response_id = response.event_id
WHERE feedback.event_type = 'feedback' AND response.event_type = 'model_response'
  AND feedback.event_timestamp BETWEEN response.event_timestamp AND response.event_timestamp + INTERVAL 24 HOURS
