WITH versioned AS (
    SELECT *, CASE WHEN json_type(body -> 'schema_version') = 'VARCHAR' THEN (body ->> 'schema_version')[:2] END
        AS major
    FROM ${screened_files}
), routed AS (
    SELECT event_date, source_file,
        CASE WHEN body IS NULL THEN 'unreadable'
             WHEN major IS NULL OR major NOT IN ('1.', '2.') THEN 'UNKNOWN_SCHEMA_VERSION'
             WHEN NOT list_has_all(json_keys(body),
                ['event_id', 'event_type', if(major = '1.', 'timestamp', 'event_timestamp')]) THEN 'missing_keys'
             WHEN major = '1.' THEN 'upgraded' ELSE 'current' END AS outcome,
        CASE WHEN outcome = 'upgraded' THEN body END AS v1,
        CASE WHEN outcome = 'current' THEN body END AS v2
    FROM versioned
)
SELECT event_date, source_file, outcome,
    coalesce(v1, v2) ->> 'schema_version' AS schema_version,
    coalesce(v1, v2) ->> 'event_id' AS event_id,
    coalesce(v1, v2) ->> 'event_type' AS event_type,
    coalesce(v2 ->> 'event_timestamp', v1 ->> 'timestamp') AS event_timestamp,
    coalesce(v2 ->> 'model_name', v1 ->> 'model_id') AS model_name,
    coalesce(v2 ->> 'prompt_char_count', v1 ->> 'prompt_length_chars') AS prompt_char_count,
    coalesce(v2 ->> 'prompt_token_count', v1 ->> 'prompt_length_tokens', v1 ->> 'input_tokens') AS prompt_token_count,
    coalesce(v2 ->> 'response_token_count', v1 ->> 'output_tokens') AS response_token_count,
    coalesce(v2 ->> 'inference_latency_ms', v1 ->> 'model_inference_ms') AS inference_latency_ms,
    coalesce(v2 ->> 'response_id', v1 ->> 'response_event_id') AS response_id,
    coalesce(v2 ->> 'rating_value', v1 ->> 'feedback_rating') AS rating_value,
    coalesce(v2 ->> 'turn_count', v1 ->> 'total_turns') AS turn_count
FROM routed
