"""Streaming aggregations of user and conversation activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tokentide.functions import events as event
from tokentide.functions import utc
from tokentide.functions.exact import micros_to_usd, clamped_sum_or_zero, total
from tokentide.functions.sql import named_columns, only_if
from tokentide.streaming.launch import StreamConfig
from tokentide.streaming.upsert_table import UpsertTable

ABANDONED_AFTER_HOURS = 24

# The Silver columns that each job reads.
_TIME_AND_COST_COLUMNS = (
    "event_type",
    "event_timestamp",
    "event_date",
    "estimated_cost_usd",
)
CONVERSATIONS_INPUT_COLUMNS = (*_TIME_AND_COST_COLUMNS, "conversation_id")
USER_TOTALS_INPUT_COLUMNS = (
    *_TIME_AND_COST_COLUMNS,
    "user_id",
    "event_id",
    "login_status",
    "subscription_tier",
    "prompt_token_count",
    "response_token_count",
)

_USER_TOTALS_SCHEMA = {
    "user_id": "string",
    "event_count": "bigint",
    "requests": "bigint",
    "input_tokens": "bigint",
    "output_tokens": "bigint",
    "cost_usd": "double",
    "first_seen_at": "timestamp",
    "last_seen_at": "timestamp",
    "subscription_tier": "string",
}
_CONVERSATIONS_SCHEMA = {
    "conversation_id": "string",
    "opened_at": "timestamp",
    "closed_at": "timestamp",
    "last_event_at": "timestamp",
    "prompts": "bigint",
    "cost_usd": "double",
}


def user_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the user totals table, keyed by ``user_id``."""
    return UpsertTable(spark, path, _USER_TOTALS_SCHEMA, keys=["user_id"])


def start_user_totals(
    events: DataFrame, table: UpsertTable, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that upserts each user's running totals and current tier. Events may arrive out of order."""
    totals_df = events.groupBy("user_id").agg(
        *named_columns(
            event_count="count(*)",
            requests=f"count_if({event.IS_RESPONSE})",
            input_tokens=clamped_sum_or_zero(event.INPUT_TOKENS),
            output_tokens=clamped_sum_or_zero(event.OUTPUT_TOKENS),
            cost_usd=micros_to_usd(total(event.COST_MICROS)),
            first_seen_at="min(event_timestamp)",
            last_seen_at="max(event_timestamp)",
            subscription_tier=event.latest(
                "subscription_tier", event.IS_SUCCESSFUL_LOGIN
            ),
        )
    )
    return table.follow(totals_df, progress)


def conversations_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table keyed by ``conversation_id``. Closed conversations keep their totals because they can reopen."""
    return UpsertTable(spark, path, _CONVERSATIONS_SCHEMA, keys=["conversation_id"])


def start_conversations(
    events: DataFrame, table: UpsertTable, progress: StreamConfig
) -> StreamingQuery:
    """Start upserting each conversation's totals and latest start and close times. Events may arrive out of order."""
    conversations_df = (
        events.filter("conversation_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .groupBy("conversation_id")
        .agg(
            *named_columns(
                opened_at=f"max({only_if(event.IS_START, 'event_timestamp')})",
                closed_at=f"max({only_if(event.IS_CLOSE, 'event_timestamp')})",
                last_event_at="max(event_timestamp)",
                prompts=f"count_if({event.IS_PROMPT})",
                cost_usd=micros_to_usd(total(event.COST_MICROS)),
            )
        )
    )
    return table.follow(conversations_df, progress)


def open_conversations(table: UpsertTable) -> DataFrame:
    """Return conversations not closed since their latest start, flagging those past the idle timeout as abandoned."""
    conversations_df = table.read()
    max_event_time = conversations_df.selectExpr("max(last_event_at)").scalar()
    idle_timeout_micros = (
        ABANDONED_AFTER_HOURS * utc.SECONDS_PER_HOUR * utc.MICROS_PER_SECOND
    )
    return (
        conversations_df.filter(
            "opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at < opened_at)"
        )
        .withColumn("now", max_event_time)
        .selectExpr(
            "* EXCEPT (closed_at, now)",
            f"{utc.micros_between('last_event_at', 'now')} > {idle_timeout_micros} AS abandoned",
        )
    )
