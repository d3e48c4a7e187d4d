"""Version 2 of the event schema: field types, fields per event type and allowed values."""

CURRENT_VERSION = "2.0"

LOGIN = "user_login"
START = "conversation_started"
PROMPT = "prompt_submitted"
RESPONSE = "model_response"
FEEDBACK = "feedback"
CLOSE = "conversation_closed"

# All fields across event types, with their data types after cleaning.
FIELD_TYPES = {
    "event_id": "string",
    "event_type": "string",
    "event_timestamp": "timestamp",
    "event_date": "date",
    "schema_version": "string",
    "user_id": "string",
    "session_id": "string",
    "conversation_id": "string",
    "subscription_tier": "string",
    "device_type": "string",
    "device_os": "string",
    "country_code": "string",
    "login_status": "string",
    "failure_reason": "string",
    "prompt_char_count": "bigint",
    "prompt_token_count": "bigint",
    "prompt_category": "string",
    "model_provider": "string",
    "model_name": "string",
    "status": "string",
    "error_code": "string",
    "response_token_count": "bigint",
    "total_latency_ms": "bigint",
    "inference_latency_ms": "bigint",
    "queue_wait_ms": "bigint",
    "time_to_first_token_ms": "bigint",
    "estimated_cost_usd": "double",
    "server_id": "string",
    "server_region": "string",
    "server_instance_type": "string",
    "response_id": "string",
    "feedback_type": "string",
    "feedback_category": "string",
    "rating_value": "bigint",
    "close_reason": "string",
    "turn_count": "bigint",
    "conversation_duration_seconds": "bigint",
}

COMMON_FIELDS = (
    "event_id",
    "event_type",
    "event_timestamp",
    "event_date",
    "schema_version",
)

# Keys that a raw JSON object must have to be ingested as an event.
ENVELOPE_KEYS = ("event_id", "event_type", "event_timestamp", "schema_version")

NUMERIC_FIELDS = tuple(
    name for name, dtype in FIELD_TYPES.items() if dtype in ("bigint", "double")
)

_CONVERSATION_FIELDS = ("user_id", "session_id", "conversation_id")

# Fields of each event type in addition to the common fields.
TYPE_SPECIFIC_FIELDS = {
    LOGIN: (
        "user_id",
        "session_id",
        "subscription_tier",
        "device_type",
        "device_os",
        "country_code",
        "login_status",
        "failure_reason",
    ),
    START: (*_CONVERSATION_FIELDS, "subscription_tier"),
    PROMPT: (
        *_CONVERSATION_FIELDS,
        "prompt_char_count",
        "prompt_token_count",
        "prompt_category",
    ),
    RESPONSE: (
        *_CONVERSATION_FIELDS,
        "model_provider",
        "model_name",
        "status",
        "error_code",
        "prompt_token_count",
        "response_token_count",
        "total_latency_ms",
        "inference_latency_ms",
        "queue_wait_ms",
        "time_to_first_token_ms",
        "estimated_cost_usd",
        "server_id",
        "server_region",
        "server_instance_type",
    ),
    FEEDBACK: (
        *_CONVERSATION_FIELDS,
        "response_id",
        "feedback_type",
        "feedback_category",
        "rating_value",
    ),
    CLOSE: (
        *_CONVERSATION_FIELDS,
        "close_reason",
        "turn_count",
        "conversation_duration_seconds",
    ),
}

# Nullable type-specific fields. A failed login creates no session, so its session_id may be null.
OPTIONAL_FIELDS = {
    LOGIN: ("session_id", "failure_reason"),
    RESPONSE: ("error_code", "server_id", "server_region", "server_instance_type"),
    FEEDBACK: ("feedback_category", "rating_value"),
}

REQUIRED_FIELDS = {
    event_type: tuple(
        name for name in fields if name not in OPTIONAL_FIELDS.get(event_type, ())
    )
    for event_type, fields in TYPE_SPECIFIC_FIELDS.items()
}

EVENT_TYPES = tuple(TYPE_SPECIFIC_FIELDS)

# Values that producers may send for each enum field (case-sensitive).
ENUMS = {
    "event_type": EVENT_TYPES,
    "subscription_tier": ("free", "pro", "enterprise"),
    "device_type": ("mobile", "desktop", "tablet", "api"),
    "device_os": ("android", "ios", "windows", "macos", "linux", "other"),
    "login_status": ("success", "failure", "locked", "mfa_timeout", "server_error"),
    "failure_reason": (
        "invalid_password",
        "account_not_found",
        "account_locked",
        "mfa_timeout",
        "mfa_invalid",
        "session_expired",
        "server_error",
        "unknown",
    ),
    "prompt_category": (
        "coding",
        "writing",
        "math",
        "research",
        "summarization",
        "translation",
        "reasoning",
        "conversation",
        "unknown",
    ),
    "model_provider": ("local", "api"),
    "status": ("success", "error", "timeout", "rate_limited"),
    "error_code": (
        "MODEL_TIMEOUT",
        "MODEL_OVERLOADED",
        "GPU_OOM",
        "INVALID_PROMPT",
        "SAFETY_FILTER",
        "CONTEXT_LENGTH_EXCEEDED",
        "NETWORK_ERROR",
        "INTERNAL_ERROR",
    ),
    "feedback_type": ("thumbs_up", "thumbs_down", "star_rating", "text", "report"),
    "feedback_category": ("accuracy", "tone", "speed", "relevance", "helpfulness"),
    "close_reason": ("user_closed", "timeout", "system_error", "max_turns_reached"),
}

MIN_RATING = 1
MAX_RATING = 5


def declared_fields(event_type: str) -> tuple[str, ...]:
    """Return all fields of an event type, or only the common fields if the type is unknown."""
    return (*COMMON_FIELDS, *TYPE_SPECIFIC_FIELDS.get(event_type, ()))


def types_declaring(field: str) -> tuple[str, ...]:
    """Return the event types that declare ``field``."""
    return tuple(
        event_type for event_type in EVENT_TYPES if field in declared_fields(event_type)
    )


def types_requiring(field: str) -> tuple[str, ...]:
    """Return the event types for which ``field`` is a required type-specific field."""
    return tuple(
        event_type for event_type in EVENT_TYPES if field in REQUIRED_FIELDS[event_type]
    )
