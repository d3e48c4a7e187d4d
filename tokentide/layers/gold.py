"""Silver-to-Gold transforms that build the six daily aggregate tables used by dashboards.

Each builder handles any number of days in one query plan, grouping rows by their partition date.
The conversation, prompt and feedback builders accept either events or the output of ``compute_subtotals``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import (
    micros_to_usd,
    rounded_dollars,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    clamp_to_bigint,
    clamped_sum,
    total,
    overflow_safe_sum,
)
from tokentide.functions.sql import named_columns, only_if
from tokentide.operators.quantiles import exact_quantiles, nearest_position
from tokentide.schema.events import ENUMS, MAX_RATING, MIN_RATING
from tokentide.schema.tables import GOLD_SCHEMAS

_SUBTOTAL_DIMENSIONS = (
    "event_type",
    "close_reason",
    "prompt_category",
    "feedback_type",
    "feedback_category",
    "rating_value",
)
_CLOSE_METRICS = ("turn_count", "conversation_duration_seconds")
_PROMPT_METRICS = ("prompt_char_count", "prompt_token_count")


def model_perf(events: DataFrame) -> DataFrame:
    """Aggregate volume, failures, latency, tokens and cost over all responses by day, model and provider."""
    status_counts = {
        f"{status}_count": f"count_if(status = '{status}')"
        for status in ENUMS["status"]
    }
    percentiles = {
        f"p{percentile}_latency_ms": nearest_position(percentile)
        for percentile in (50, 95, 99)
    }
    metrics_df = exact_quantiles(
        events.filter(event.IS_RESPONSE),
        keys=["event_date", "model_name", "model_provider"],
        value="total_latency_ms",
        positions=percentiles,
        totals={
            "invocation_count": "count(*)",
            **status_counts,
            "latency_sum": overflow_safe_sum("total_latency_ms"),
            "latency_count": "count(total_latency_ms)",
            "ttft_sum": overflow_safe_sum("time_to_first_token_ms"),
            "ttft_count": "count(time_to_first_token_ms)",
            "input_tokens": overflow_safe_sum("prompt_token_count"),
            "output_tokens": overflow_safe_sum("response_token_count"),
            "cost_micros": f"sum({event.COST_MICROS})",
            "cost_count": f"count({event.COST_MICROS})",
        },
    )
    return metrics_df.selectExpr(
        "model_name",
        "model_provider",
        "invocation_count",
        *status_counts,
        f"{rounded_ratio('latency_sum', 'latency_count', 1)} AS avg_latency_ms",
        *(f"double({name}) AS {name}" for name in percentiles),
        f"{rounded_ratio('ttft_sum', 'ttft_count', 1)} AS avg_ttft_ms",
        f"{clamp_to_bigint('input_tokens')} AS total_input_tokens",
        f"{clamp_to_bigint('output_tokens')} AS total_output_tokens",
        f"{rounded_dollars('cost_micros', 4)} AS total_cost_usd",
        f"{micros_to_usd(rounded_ratio('cost_micros', 'cost_count', 0))} AS avg_cost_usd",
        f"{rounded_percent('success_count', 'invocation_count', 2)} AS success_rate_pct",
        f"{rounded_percent('error_count', 'invocation_count', 2)} AS error_rate_pct",
        "event_date",
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity by user and day. Metrics are null for event types the user did not send that day."""
    keys = ["user_id", "event_date"]
    user_events = events.filter("user_id IS NOT NULL")
    activity = user_events.groupBy(*keys).agg(
        *named_columns(
            login_count=f"nullifzero(count_if({event.IS_LOGIN}))",
            successful_logins=f"sum({only_if(event.IS_LOGIN, f'IF({event.IS_SUCCESSFUL_LOGIN}, 1, 0)')})",
            total_requests=f"nullifzero(count_if({event.IS_RESPONSE}))",
            total_input_tokens=clamped_sum(event.INPUT_TOKENS),
            total_output_tokens=clamped_sum(event.OUTPUT_TOKENS),
            total_cost_usd=rounded_dollars(f"sum({event.COST_MICROS})", 4),
            avg_latency_ms=rounded_mean(
                only_if(event.IS_RESPONSE, "total_latency_ms"), 1
            ),
            prompt_count=f"nullifzero(count_if({event.IS_PROMPT}))",
            avg_prompt_length=rounded_mean(
                only_if(event.IS_PROMPT, "prompt_char_count"), 1
            ),
            session_count="nullifzero(count(DISTINCT session_id))",
            conversation_count=f"nullifzero(count_if({event.IS_START}))",
        )
    )
    # Selecting the latest string value requires a sort. Aggregate it separately so only logins are sorted.
    logins = user_events.filter(event.IS_SUCCESSFUL_LOGIN)
    tiers = logins.groupBy(*keys).agg(
        *named_columns(subscription_tier=event.latest("subscription_tier"))
    )
    return activity.join(tiers, keys, "left").selectExpr(*GOLD_SCHEMAS["user_activity"])


def compute_subtotals(events: DataFrame) -> DataFrame:
    """Pre-aggregate the event count and each metric's sum, count and max by day and subtotal dimensions."""
    metrics = (*_CLOSE_METRICS, *_PROMPT_METRICS)
    agg_exprs = {"event_count": "sum(event_count)"}
    for name in metrics:
        agg_exprs[f"sum_{name}"] = overflow_safe_sum(f"sum_{name}")
        agg_exprs[f"count_{name}"] = f"sum(count_{name})"
        agg_exprs[f"max_{name}"] = f"max(max_{name})"
    return (
        _as_subtotals(events, *metrics)
        .groupBy("event_date", *_SUBTOTAL_DIMENSIONS)
        .agg(*named_columns(**agg_exprs))
    )


def conversation_stats(events: DataFrame) -> DataFrame:
    """Aggregate daily conversation starts and closes, with turns and duration for closed conversations.

    Every day in the input produces a row. Starts and closes are counted independently, not matched.
    """
    close_count = _count(event.IS_CLOSE)
    daily = (
        _as_subtotals(events, *_CLOSE_METRICS)
        .groupBy("event_date")
        .agg(
            *named_columns(
                total_conversations_started=_count(event.IS_START),
                total_conversations_closed=close_count,
                avg_turns=_mean("turn_count", event.IS_CLOSE),
                max_turns=f"max({only_if(event.IS_CLOSE, 'max_turn_count')})",
                avg_duration_seconds=_mean(
                    "conversation_duration_seconds", event.IS_CLOSE
                ),
                max_duration_seconds=f"max({only_if(event.IS_CLOSE, 'max_conversation_duration_seconds')})",
                user_closed_pct=rounded_percent(
                    _count(f"{event.IS_CLOSE} AND close_reason = 'user_closed'"),
                    close_count,
                    2,
                ),
            )
        )
    )
    return daily.selectExpr(*GOLD_SCHEMAS["conversation_stats"])


def prompt_analytics(events: DataFrame) -> DataFrame:
    """Aggregate prompt count and size by day and category."""
    prompts = _as_subtotals(events.filter(event.IS_PROMPT), *_PROMPT_METRICS)
    daily = prompts.groupBy("event_date", "prompt_category").agg(
        *named_columns(
            submission_count=_count(),
            avg_prompt_length=_mean("prompt_char_count"),
            max_prompt_length="max(max_prompt_char_count)",
            avg_tokens=_mean("prompt_token_count"),
            total_tokens=clamped_sum("sum_prompt_token_count"),
        )
    )
    return daily.selectExpr(*GOLD_SCHEMAS["prompt_analytics"])


def feedback_summary(events: DataFrame) -> DataFrame:
    """Aggregate feedback by day and type, with the mean and histogram of star ratings."""
    histogram = {
        f"rating_{n}": _count(f"rating_value = {n}")
        for n in range(MIN_RATING, MAX_RATING + 1)
    }
    feedback = _as_subtotals(events.filter(event.IS_FEEDBACK))
    daily = feedback.groupBy("event_date", "feedback_type").agg(
        *named_columns(count=_count(), avg_rating=_mean_rating(), **histogram)
    )
    return daily.selectExpr(*GOLD_SCHEMAS["feedback_summary"])


def feedback_categories(events: DataFrame) -> DataFrame:
    """Aggregate feedback by day and category, excluding rows with a null category."""
    feedback = _as_subtotals(
        events.filter(f"{event.IS_FEEDBACK} AND feedback_category IS NOT NULL")
    )
    daily = feedback.groupBy("event_date", "feedback_category").agg(
        *named_columns(count=_count(), avg_rating=_mean_rating())
    )
    return daily.selectExpr(*GOLD_SCHEMAS["feedback_categories"])


def _as_subtotals(df: DataFrame, *metrics: str) -> DataFrame:
    """Convert each event to a single-event subtotal. Pre-aggregated input is returned unchanged."""
    if "event_count" in df.columns:
        return df
    subtotal_exprs = {"event_count": "1L"}
    for name in metrics:
        subtotal_exprs |= {
            f"sum_{name}": name,
            f"count_{name}": f"int({name} IS NOT NULL)",
            f"max_{name}": name,
        }
    return df.select("*", *named_columns(**subtotal_exprs))


def _count(condition: str = "true") -> str:
    return total(only_if(condition, "event_count"))


def _mean(metric: str, condition: str = "true") -> str:
    sums = only_if(condition, f"sum_{metric}")
    counts = only_if(condition, f"count_{metric}")
    return rounded_ratio(overflow_safe_sum(sums), total(counts), 1)


def _mean_rating() -> str:
    return rounded_ratio(
        overflow_safe_sum("rating_value", "event_count"),
        _count("rating_value IS NOT NULL"),
        2,
    )


@dataclass(frozen=True)
class GoldTable:
    """A Gold table's builder and the column whose daily sum is recorded as its control total.

    Dashboards sort each day's rows by ``measure`` descending, breaking ties by ``labels``.
    """

    build: Callable[[DataFrame], DataFrame]
    control_column: str
    measure: str
    labels: tuple[str, ...]

    @property
    def has_row_every_day(self) -> bool:
        """Whether the table's grain is one row per day."""
        return not self.labels


SUBTOTAL_BASED_TABLES = frozenset(
    {
        "conversation_stats",
        "prompt_analytics",
        "feedback_summary",
        "feedback_categories",
    }
)

_STARTS_COLUMN = "total_conversations_started"

GOLD_TABLES = {
    "user_activity": GoldTable(
        user_activity, "session_count", "total_cost_usd", ("user_id",)
    ),
    "model_perf": GoldTable(
        model_perf,
        "invocation_count",
        "invocation_count",
        ("model_name", "model_provider"),
    ),
    "conversation_stats": GoldTable(
        conversation_stats, _STARTS_COLUMN, _STARTS_COLUMN, ()
    ),
    "prompt_analytics": GoldTable(
        prompt_analytics, "submission_count", "submission_count", ("prompt_category",)
    ),
    "feedback_summary": GoldTable(
        feedback_summary, "count", "count", ("feedback_type",)
    ),
    "feedback_categories": GoldTable(
        feedback_categories, "count", "count", ("feedback_category",)
    ),
}
