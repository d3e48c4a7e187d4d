-- Silver with times on the UTC clock, responses' cost as a decimal and feedback's rating.
SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp),
    CASE WHEN event_type = 'model_response' THEN estimated_cost_usd::DECIMAL(18, 6) END AS cost,
    coalesce(rating_value, CASE feedback_type WHEN 'thumbs_up' THEN 5 WHEN 'thumbs_down' THEN 1 END) AS rating
FROM silver_events
