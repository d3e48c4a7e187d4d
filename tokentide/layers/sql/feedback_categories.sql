SELECT feedback_category, count(*) AS count,
    round(avg(rating_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_rating, event_date
FROM silver_events WHERE event_type = 'feedback' AND feedback_category IS NOT NULL
GROUP BY event_date, feedback_category
