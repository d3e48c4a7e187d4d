"""Ordered column names and types for the stored tables.

``event_date`` is always the partition date an event landed under. For late-arriving
events, it differs from the date of the event timestamp.
"""

from collections.abc import Mapping

from tokentide.schema.events import FIELD_TYPES

TableSchema = Mapping[str, str]

LANDING_SCHEMA = {
    "source_file": "string",
    "event_date": "date",
    "file_content": "string",
}
LISTING_SCHEMA = {"source_file": "string", "event_date": "date", "file_bytes": "bigint"}

# Bronze stores every event field as a raw string so that a malformed value never fails a load.
BRONZE_EVENTS_SCHEMA = {
    **dict.fromkeys(FIELD_TYPES, "string"),
    "event_date": "date",
    "payload_event_date": "string",
    "source_file": "string",
}
BRONZE_SCHEMA = {
    **BRONZE_EVENTS_SCHEMA,
    "extra_fields": "string",
    "file_bytes": "bigint",
}

# Metadata for rows added by a merge or replay: the delivery's sequence number and type, and the row's outcome.
ARRIVAL_SCHEMA = {
    "delivery_no": "int",
    "origin": "string",
    "fate": "string",
    "arrival_key": "string",
}
ADDITIONS_SCHEMA = {**BRONZE_SCHEMA, **ARRIVAL_SCHEMA}

# Files that are not valid UTF-8 populate ``original_bytes`` instead of ``original_content``.
QUARANTINE_SCHEMA = {
    "event_date": "date",
    "original_filename": "string",
    "original_content": "string",
    "quarantine_reason": "string",
    "missing_keys": "string",
    "quarantine_timestamp": "timestamp",
    "original_bytes": "binary",
}

SILVER_SCHEMA = {**FIELD_TYPES, "source_file": "string"}

REJECTS_SCHEMA = {
    **BRONZE_SCHEMA,
    "reject_reason": "string",
    "invalid_enums": "string",
    "missing_fields": "string",
    "delivery_no": "int",
}

USERS_SCHEMA = {"user_id": "string"}

MODEL_PRICES_SCHEMA = {
    "model_name": "string",
    "input_usd_per_1k": "double",
    "output_usd_per_1k": "double",
}

# ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current period.
RATE_HISTORY_SCHEMA = {
    **MODEL_PRICES_SCHEMA,
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}

RUN_LOG_SCHEMA = {
    "run_id": "string",
    "stage": "string",
    "started_at": "timestamp",
    "duration_seconds": "double",
    "target_date": "date",
    "event_date": "date",
    "metric": "string",
    "label": "string",
    "metric_value": "bigint",
}

GOLD_SCHEMAS = {
    "model_perf": {
        "model_name": "string",
        "model_provider": "string",
        "invocation_count": "bigint",
        "success_count": "bigint",
        "error_count": "bigint",
        "timeout_count": "bigint",
        "rate_limited_count": "bigint",
        "avg_latency_ms": "double",
        "p50_latency_ms": "double",
        "p95_latency_ms": "double",
        "p99_latency_ms": "double",
        "avg_ttft_ms": "double",
        "total_input_tokens": "bigint",
        "total_output_tokens": "bigint",
        "total_cost_usd": "double",
        "avg_cost_usd": "double",
        "success_rate_pct": "double",
        "error_rate_pct": "double",
        "event_date": "date",
    },
    "user_activity": {
        "user_id": "string",
        "login_count": "bigint",
        "successful_logins": "bigint",
        "total_requests": "bigint",
        "total_input_tokens": "bigint",
        "total_output_tokens": "bigint",
        "total_cost_usd": "double",
        "avg_latency_ms": "double",
        "prompt_count": "bigint",
        "avg_prompt_length": "double",
        "session_count": "bigint",
        "conversation_count": "bigint",
        "subscription_tier": "string",
        "event_date": "date",
    },
    "conversation_stats": {
        "total_conversations_started": "bigint",
        "total_conversations_closed": "bigint",
        "avg_turns": "double",
        "max_turns": "bigint",
        "avg_duration_seconds": "double",
        "max_duration_seconds": "bigint",
        "user_closed_pct": "double",
        "event_date": "date",
    },
    "prompt_analytics": {
        "prompt_category": "string",
        "submission_count": "bigint",
        "avg_prompt_length": "double",
        "max_prompt_length": "bigint",
        "avg_tokens": "double",
        "total_tokens": "bigint",
        "event_date": "date",
    },
    "feedback_summary": {
        "feedback_type": "string",
        "count": "bigint",
        "avg_rating": "double",
        "rating_1": "bigint",
        "rating_2": "bigint",
        "rating_3": "bigint",
        "rating_4": "bigint",
        "rating_5": "bigint",
        "event_date": "date",
    },
    "feedback_categories": {
        "feedback_category": "string",
        "count": "bigint",
        "avg_rating": "double",
        "event_date": "date",
    },
}


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
