SELECT feedback_type, count(*) AS count,
    round(avg(rating_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_rating,
    count(*) FILTER (rating_value = 1) AS rating_1,
    count(*) FILTER (rating_value = 2) AS rating_2,
    count(*) FILTER (rating_value = 3) AS rating_3,
    count(*) FILTER (rating_value = 4) AS rating_4,
    count(*) FILTER (rating_value = 5) AS rating_5,
    event_date
FROM silver_events WHERE event_type = 'feedback' GROUP BY event_date, feedback_type
