"""Reports on Gold tables over an inclusive date range. A reversed range returns no rows.

Averages are unweighted means of Gold's rounded daily metrics, so every day has equal weight and
results can be reconciled with the daily rows on the same dashboard.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.exact import micros_to_usd, usd_to_micros, ratio, rounded_ratio
from tokentide.functions.sql import named_columns
from tokentide.operators.calendar import days_between
from tokentide.reports.daily import DEFAULT_TOP_USERS
from tokentide.sources.lake import Lake

_TOTAL_COST = micros_to_usd(f"sum({usd_to_micros('total_cost_usd')})")


def model_perf_trend(lake: Lake, first: date, last: date) -> DataFrame:
    """Return daily model performance for the date range."""
    return _read_range(lake, "model_perf", first, last).orderBy(
        "event_date",
        F.asc_nulls_last("model_name"),
        F.desc("invocation_count"),
        F.asc_nulls_last("model_provider"),
    )


def user_activity_trend(
    lake: Lake, first: date, last: date, limit: int = DEFAULT_TOP_USERS
) -> DataFrame:
    """Return the top user-days by total cost; a user can appear more than once."""
    activity_df = _read_range(lake, "user_activity", first, last)
    return activity_df.orderBy(
        F.desc_nulls_last("total_cost_usd"), "event_date", "user_id"
    ).limit(limit)


def feedback_trend(lake: Lake, first: date, last: date) -> DataFrame:
    """Return daily feedback summaries for the date range."""
    summary_df = _read_range(lake, "feedback_summary", first, last)
    return summary_df.orderBy(
        "event_date", F.desc("count"), F.asc_nulls_last("feedback_type")
    )


def daily_kpis(lake: Lake, first: date, last: date) -> DataFrame:
    """Return KPIs for each day with responses; missing feedback or conversation metrics are null."""
    model_perf_df = (
        _read_range(lake, "model_perf", first, last)
        .groupBy("event_date")
        .agg(
            *named_columns(
                total_invocations="sum(invocation_count)",
                total_cost_usd=_TOTAL_COST,
                avg_latency=_mean("avg_latency_ms"),
                avg_success_rate=_mean("success_rate_pct"),
            )
        )
    )
    feedback_df = (
        _read_range(lake, "feedback_summary", first, last)
        .groupBy("event_date")
        .agg(
            *named_columns(avg_rating=_mean("avg_rating"), total_feedback="sum(count)")
        )
    )
    conversations_df = _read_range(lake, "conversation_stats", first, last).select(
        "event_date", "total_conversations_started"
    )
    return (
        model_perf_df.join(feedback_df, "event_date", "left")
        .join(conversations_df, "event_date", "left")
        .orderBy("event_date")
    )


def model_reliability(lake: Lake, first: date, last: date) -> DataFrame:
    """Models from least to most reliable."""
    group_keys = ["model_name", "model_provider"]
    return (
        _read_range(lake, "model_perf", first, last)
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                total_invocations="sum(invocation_count)",
                avg_success_rate=_rounded_mean("success_rate_pct", 1),
                total_errors="sum(error_count)",
                total_timeouts="sum(timeout_count)",
                total_rate_limited="sum(rate_limited_count)",
                avg_latency_ms=_rounded_mean("avg_latency_ms", 0),
                avg_p95_latency_ms=_rounded_mean("p95_latency_ms", 0),
                total_cost_usd=_TOTAL_COST,
            )
        )
        .orderBy("avg_success_rate", *map(F.asc_nulls_last, group_keys))
    )


def _read_range(lake: Lake, table_name: str, first: date, last: date) -> DataFrame:
    return lake.gold[table_name].read(days_between(first, last))


def _exact_sum(metric_col: str) -> str:
    return f"sum(CAST({metric_col} AS DECIMAL(24, 4)))"


def _mean(metric_col: str) -> str:
    return ratio(_exact_sum(metric_col), f"count({metric_col})")


def _rounded_mean(metric_col: str, scale: int) -> str:
    return rounded_ratio(_exact_sum(metric_col), f"count({metric_col})", scale)
