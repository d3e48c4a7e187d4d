SELECT prompt_category, count(*) AS submission_count,
    round(avg(prompt_char_count)::DECIMAL(38, 9), 1)::DOUBLE AS avg_prompt_length,
    max(prompt_char_count) AS max_prompt_length,
    round(avg(prompt_token_count)::DECIMAL(38, 9), 1)::DOUBLE AS avg_tokens,
    sum(prompt_token_count)::BIGINT AS total_tokens,
    event_date
FROM silver_events WHERE event_type = 'prompt_submitted' GROUP BY event_date, prompt_category
