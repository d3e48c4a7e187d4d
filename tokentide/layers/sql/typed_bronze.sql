-- Every Bronze row with its timestamp and numbers converted.
SELECT * EXCLUDE (payload_event_date) REPLACE (
    CASE WHEN event_timestamp SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
         THEN make_timestamp(epoch_us(TRY_CAST(
            event_timestamp || CASE WHEN event_timestamp[20:] SIMILAR TO '[.0-9]*' THEN 'Z' ELSE '' END
                AS TIMESTAMPTZ)))
         END AS event_timestamp,
    CASE WHEN estimated_cost_usd SIMILAR TO '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'
          AND isfinite(TRY_CAST(estimated_cost_usd AS DOUBLE))
              THEN estimated_cost_usd::DOUBLE END AS estimated_cost_usd,
    CASE WHEN prompt_char_count SIMILAR TO '-?[0-9]{1,18}' THEN prompt_char_count::BIGINT END
        AS prompt_char_count,
    CASE WHEN prompt_token_count SIMILAR TO '-?[0-9]{1,18}' THEN prompt_token_count::BIGINT END
        AS prompt_token_count,
    CASE WHEN response_token_count SIMILAR TO '-?[0-9]{1,18}' THEN response_token_count::BIGINT END
        AS response_token_count,
    CASE WHEN total_latency_ms SIMILAR TO '-?[0-9]{1,18}' THEN total_latency_ms::BIGINT END
        AS total_latency_ms,
    CASE WHEN inference_latency_ms SIMILAR TO '-?[0-9]{1,18}' THEN inference_latency_ms::BIGINT END
        AS inference_latency_ms,
    CASE WHEN queue_wait_ms SIMILAR TO '-?[0-9]{1,18}' THEN queue_wait_ms::BIGINT END AS queue_wait_ms,
    CASE WHEN time_to_first_token_ms SIMILAR TO '-?[0-9]{1,18}' THEN time_to_first_token_ms::BIGINT END
        AS time_to_first_token_ms,
    CASE WHEN rating_value SIMILAR TO '-?[0-9]{1,18}' THEN rating_value::BIGINT END AS rating_value,
    CASE WHEN turn_count SIMILAR TO '-?[0-9]{1,18}' THEN turn_count::BIGINT END AS turn_count,
    CASE WHEN conversation_duration_seconds SIMILAR TO '-?[0-9]{1,18}' THEN conversation_duration_seconds::BIGINT END
        AS conversation_duration_seconds
)
FROM bronze_events
