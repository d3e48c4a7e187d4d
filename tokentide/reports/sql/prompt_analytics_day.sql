SELECT * FROM ${prompt_analytics} WHERE event_date = '2026-04-08' ORDER BY submission_count DESC, prompt_category
