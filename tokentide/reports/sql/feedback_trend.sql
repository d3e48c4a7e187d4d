SELECT * FROM ${feedback_summary} WHERE event_date BETWEEN '2026-03-04' AND '2026-04-12'
ORDER BY event_date, count DESC, feedback_type
