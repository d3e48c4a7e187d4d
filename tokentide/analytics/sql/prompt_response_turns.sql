WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY conversation_id
                                 ORDER BY event_timestamp, event_type = 'model_response', event_id) AS place
    FROM ${first_deliveries}
    WHERE event_type IN ('prompt_submitted', 'model_response')
      AND conversation_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT prompt.event_id AS prompt_event_id, prompt.conversation_id,
    row_number() OVER (PARTITION BY prompt.conversation_id ORDER BY prompt.place) AS turn_no,
    prompt.event_timestamp AS prompted_at, prompt.prompt_category,
    answer.event_id AS response_event_id, answer.model_name, answer.status,
    (epoch_us(answer.event_timestamp) - epoch_us(prompt.event_timestamp)) // 1000 AS wait_ms
FROM events AS prompt LEFT JOIN events AS answer
    ON answer.conversation_id = prompt.conversation_id AND answer.place = prompt.place + 1
    AND answer.event_type = 'model_response'
WHERE prompt.event_type = 'prompt_submitted'
