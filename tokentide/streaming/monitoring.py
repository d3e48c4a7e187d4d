"""Streaming jobs that monitor model health and response feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokentide.analytics.reliability import IS_FAILING
from tokentide.functions import events as event
from tokentide.functions.sql import named_columns
from tokentide.functions.utc import MICROS_PER_SECOND
from tokentide.streaming.interval_join import join_within_interval
from tokentide.streaming.launch import (
    StreamConfig,
    start_parquet_append,
    filter_late_events,
)
from tokentide.streaming.upsert_table import UpsertTable

FEEDBACK_WINDOW_HOURS = 24

# The Silver columns that each job reads.
MODEL_HEALTH_INPUT_COLUMNS = (
    "event_type",
    "event_timestamp",
    "event_date",
    "model_name",
    "status",
    "total_latency_ms",
)
FEEDBACK_JOIN_INPUT_COLUMNS = (
    *event.EVENT_ORDER,
    "event_type",
    "model_name",
    "total_latency_ms",
    "response_id",
    "feedback_type",
    "rating_value",
)

FEEDBACK_PAIRS_SCHEMA = {
    "feedback_date": "date",
    "feedback_id": "string",
    "response_date": "date",
    "response_id": "string",
    "model_name": "string",
    "total_latency_ms": "bigint",
    "feedback_type": "string",
    "rating_value": "bigint",
    "delay_seconds": "bigint",
}
_MODEL_HEALTH_SCHEMA = {
    "window_start": "timestamp",
    "model_name": "string",
    "responses": "bigint",
    "failures": "bigint",
    "avg_latency_ms": "double",
    "max_latency_ms": "bigint",
    "alert": "boolean",
}


def model_health_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the model health table, keyed by model and one-hour sliding window."""
    return UpsertTable(
        spark, path, _MODEL_HEALTH_SCHEMA, keys=["window_start", "model_name"]
    )


def start_model_health(
    events: DataFrame, table: UpsertTable, progress: StreamConfig
) -> StreamingQuery:
    """Aggregate failures and latency per model over one-hour windows sliding every 15 minutes, with an ``alert`` flag.

    Each window is upserted as soon as it changes, since alerts cannot wait days for late events.
    """
    windowed_df = (
        filter_late_events(events.filter(event.IS_RESPONSE))
        .groupBy(F.window("event_timestamp", "1 hour", "15 minutes"), "model_name")
        .agg(
            *named_columns(
                responses="count(*)",
                failures=f"count_if({event.IS_FAILED_RESPONSE})",
                avg_latency_ms="avg(total_latency_ms)",
                max_latency_ms="max(total_latency_ms)",
            )
        )
    )
    return table.follow(
        windowed_df.selectExpr(
            "*", "window.start AS window_start", f"{IS_FAILING} AS alert"
        ),
        progress,
    )


def start_feedback_join(
    events: DataFrame,
    path: str,
    progress: StreamConfig,
    spread: int = 8,
    buckets: int = 128,
) -> StreamingQuery:
    """Append feedback given within 24 hours of its response, enriched with that response's model and latency.

    Either side may arrive first; both are buffered in state until the watermark rules out a match.

    Any response can become a hot key, so all feedback is salted across ``spread`` tasks, with a narrow
    projection of the response replicated to each. Keys are hashed into ``buckets``, and a task holds one
    bucket of new and buffered responses in memory at a time. ``spread`` and ``buckets`` must not change
    for the lifetime of a checkpoint.
    """
    response_payload = (
        "array(string(unix_date(event_date)), model_name, string(total_latency_ms))"
    )
    feedback_payload = "array(string(unix_date(event_date)), event_id, feedback_type, string(rating_value))"
    keyed_df = filter_late_events(
        events.filter(f"{event.IS_RESPONSE} OR {event.IS_FEEDBACK}")
    ).selectExpr(
        f"IF({event.IS_RESPONSE}, event_id, response_id) AS key",
        f"{event.IS_RESPONSE} AS is_lead",
        "event_timestamp",
        f"to_json(IF({event.IS_RESPONSE}, {response_payload}, {feedback_payload})) AS details",
    )
    joined_df = join_within_interval(
        keyed_df, FEEDBACK_WINDOW_HOURS * 3_600 * MICROS_PER_SECOND, spread, buckets
    ).selectExpr(
        "*",
        "from_json(lead, 'array<string>') AS response",
        "from_json(follower, 'array<string>') AS feedback",
    )
    pairs_df = joined_df.selectExpr(
        "date_from_unix_date(int(feedback[0])) AS feedback_date",
        "feedback[1] AS feedback_id",
        "date_from_unix_date(int(response[0])) AS response_date",
        "key AS response_id",
        "response[1] AS model_name",
        "bigint(response[2]) AS total_latency_ms",
        "feedback[2] AS feedback_type",
        "bigint(feedback[3]) AS rating_value",
        f"delay_micros div {MICROS_PER_SECOND} AS delay_seconds",
    )
    return start_parquet_append(pairs_df, path, progress)
