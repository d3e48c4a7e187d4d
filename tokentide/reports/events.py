"""Dashboard reports that need event-level data and therefore read from Silver."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions import events as event
from tokentide.functions.exact import rounded_ratio, total, overflow_safe_sum
from tokentide.functions.sql import literal, named_columns, only_if
from tokentide.functions.utc import day_of_week, hour_of_day
from tokentide.operators.calendar import days_between
from tokentide.operators.quantiles import ceiling_position, exact_quantiles
from tokentide.schema.events import FEEDBACK, FIELD_TYPES, declared_fields
from tokentide.sources.day_table import DaySource

DEFAULT_RECENT_EVENTS = 100

# Latency buckets and their dashboard labels.
_LATENCY_BUCKET = """CASE WHEN total_latency_ms < 500 THEN 'Fast (<500ms)'
                          WHEN total_latency_ms < 1500 THEN 'Medium (500ms-1.5s)'
                          ELSE 'Slow (>1.5s)' END"""


def recent_events(
    silver: DaySource,
    day: date | None = None,
    event_type: str | None = None,
    limit: int = DEFAULT_RECENT_EVENTS,
) -> DataFrame:
    """Return the latest events by timestamp, optionally filtered by partition date and event type.

    A first pass over the timestamp column finds the cutoff for the top ``limit`` events. Pushing
    that filter down lets the full-row scan skip nearly every file.
    """
    events_df = silver.read([day] if day else None)
    if event_type is not None:
        events_df = events_df.filter(f"event_type = {literal(event_type)}")
    timestamp_desc = F.desc_nulls_last("event_timestamp")
    latest_timestamps_df = (
        events_df.select("event_timestamp").orderBy(timestamp_desc).limit(limit)
    )
    timestamp_count, cutoff_micros = latest_timestamps_df.selectExpr(
        "count(event_timestamp)", "unix_micros(min(event_timestamp))"
    ).first()
    if timestamp_count == limit > 0:
        events_df = events_df.filter(
            f"event_timestamp >= timestamp_micros({cutoff_micros})"
        )
    return (
        events_df.orderBy(timestamp_desc, "event_id", "event_date")
        .limit(limit)
        .selectExpr(*FIELD_TYPES)
    )


def recent_feedback(
    silver: DaySource, day: date | None = None, limit: int = DEFAULT_RECENT_EVENTS
) -> DataFrame:
    """Return the latest feedback events, selecting only the fields declared for that event type."""
    return recent_events(silver, day, FEEDBACK, limit).selectExpr(
        *declared_fields(FEEDBACK)
    )


def latency_heatmap(silver: DaySource, first: date, last: date) -> DataFrame:
    """Return p95 response latency by day of week and hour of day."""
    responses_df = silver.read(days_between(first, last)).filter(event.IS_RESPONSE)
    quantiles_df = exact_quantiles(
        responses_df.selectExpr(
            f"{hour_of_day('event_timestamp')} AS hour",
            f"{day_of_week('event_timestamp')} AS day_of_week",
            "total_latency_ms",
        ),
        keys=["hour", "day_of_week"],
        value="total_latency_ms",
        positions={"p95": ceiling_position(95)},
        totals={"sample_count": "count(*)"},
    )
    return quantiles_df.selectExpr(
        "hour", "day_of_week", "double(p95) AS p95_latency", "sample_count"
    ).orderBy(F.asc_nulls_last("day_of_week"), "hour")


def feedback_latency(silver: DaySource, first: date, last: date) -> DataFrame:
    """Return the average rating and latency per latency bucket, highest rating first.

    Each response is weighted by its feedback count, or 1 if it has no feedback. Feedback is
    pre-aggregated per response, so the weight is applied numerically without join fan-out.
    """
    events_df = silver.read(days_between(first, last))
    feedback_df = (
        events_df.filter(event.IS_FEEDBACK)
        .groupBy(*named_columns(event_id="response_id"))
        .agg(
            *named_columns(
                feedback_count="count(*)",
                ratings=f"count({event.RATING})",
                rating_sum=f"sum({event.RATING})",
            )
        )
    )
    weight = "coalesce(feedback_count, 1)"
    latency_weight_sum = f"sum({only_if('total_latency_ms IS NOT NULL', weight)})"
    return (
        events_df.filter(event.IS_RESPONSE)
        .join(feedback_df, "event_id", "left")
        .groupBy(*named_columns(latency_bucket=_LATENCY_BUCKET))
        .agg(
            *named_columns(
                avg_rating=f"coalesce({rounded_ratio('sum(rating_sum)', 'sum(ratings)', 2)}, 0D)",
                sample_count=total("ratings"),
                avg_latency_ms=rounded_ratio(
                    overflow_safe_sum("total_latency_ms", weight), latency_weight_sum, 1
                ),
            )
        )
        .orderBy(F.desc("avg_rating"), "latency_bucket")
    )
