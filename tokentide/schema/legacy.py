"""Version 1 of the event schema and its field mappings to version 2."""

from tokentide.schema.events import FIELD_TYPES

# Version 2 field -> its version 1 source JSON keys, coalesced in order.
LEGACY_KEYS = {
    "event_timestamp": ("timestamp",),
    "prompt_char_count": ("prompt_length_chars",),
    "prompt_token_count": ("prompt_length_tokens", "input_tokens"),
    "model_name": ("model_id",),
    "response_token_count": ("output_tokens",),
    "inference_latency_ms": ("model_inference_ms",),
    "response_id": ("response_event_id",),
    "rating_value": ("feedback_rating",),
    "turn_count": ("total_turns",),
}

# Source JSON keys for every version 2 field, by major schema version.
VERSION_2_KEYS = {name: (name,) for name in FIELD_TYPES}
VERSION_1_KEYS = VERSION_2_KEYS | LEGACY_KEYS

# The archive table's column names match the JSON keys, except for the timestamp.
LEGACY_COLUMNS = VERSION_1_KEYS | {"event_timestamp": ("ts",)}

# Version 1 denormalized these login attributes onto every prompt event.
LOGIN_ATTRIBUTES = ("subscription_tier", "device_type", "device_os", "country_code")

LEGACY_EVENTS_SCHEMA = {
    "event_id": "string",
    "event_type": "string",
    "ts": "timestamp",
    "event_date": "date",
    "schema_version": "string",
    "user_id": "string",
    "session_id": "string",
    "subscription_tier": "string",
    "device_type": "string",
    "device_os": "string",
    "country_code": "string",
    "login_status": "string",
    "failure_reason": "string",
    "conversation_id": "string",
    "title": "string",
    "is_continuation": "boolean",
    "prompt_length_chars": "bigint",
    "prompt_length_tokens": "bigint",
    "prompt_event_id": "string",
    "model_id": "string",
    "model_version": "string",
    "model_provider": "string",
    "status": "string",
    "error_code": "string",
    "error_message": "string",
    "response_length_chars": "bigint",
    "response_length_tokens": "bigint",
    "input_tokens": "bigint",
    "output_tokens": "bigint",
    "total_tokens": "bigint",
    "total_latency_ms": "bigint",
    "time_to_first_token_ms": "bigint",
    "model_inference_ms": "bigint",
    "queue_wait_ms": "bigint",
    "post_processing_ms": "bigint",
    "prompt_category": "string",
    "server_id": "string",
    "server_region": "string",
    "server_instance_type": "string",
    "response_event_id": "string",
    "feedback_type": "string",
    "feedback_rating": "bigint",
    "feedback_text": "string",
    "close_reason": "string",
    "total_turns": "bigint",
    "conversation_duration_seconds": "bigint",
}
