SELECT * FROM ${feedback_categories} WHERE event_date = '2026-04-08' ORDER BY count DESC, feedback_category
