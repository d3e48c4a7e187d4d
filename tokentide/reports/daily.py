"""Single-day reports on Gold tables, sorted for dashboard display.

Reports default to the latest Gold day. They never fall back to an earlier one, so an empty
result means there was no activity that day, and all dashboard panels show the same day.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.sql import is_in
from tokentide.operators.calendar import create_days_df
from tokentide.operators.tallies import aggregate_daily_counts
from tokentide.sources.lake import Lake

DEFAULT_TOP_USERS = 20


def list_gold_days(lake: Lake) -> list[date]:
    """Return the days for which any Gold table has been built, in ascending order."""
    return sorted({day for table in lake.gold.values() for day in table.days()})


def available_dates(lake: Lake) -> DataFrame:
    """Return the days available in Gold, flagging empty days and the latest (default) day."""
    days = list_gold_days(lake)
    counts_df = aggregate_daily_counts(
        [
            (create_days_df(lake.spark, days), {}),
            (lake.gold["user_activity"].read(), {"users": "1"}),
            (
                lake.gold["conversation_stats"].read(),
                {"started": "total_conversations_started"},
            ),
        ]
    )
    return counts_df.selectExpr(
        "event_date",
        "users = 0 AS is_empty",
        f"{is_in('event_date', days[-1:])} AS is_latest",
        "started AS total_conversations_started",
    ).orderBy("event_date")


def model_perf_day(lake: Lake, day: date | None = None) -> DataFrame:
    """Return the day's model performance, sorted by invocation count descending."""
    return _sort_descending(
        _read_day(lake, "model_perf", day),
        "invocation_count",
        "model_name",
        "model_provider",
    )


def top_users_day(
    lake: Lake, day: date | None = None, limit: int = DEFAULT_TOP_USERS
) -> DataFrame:
    """Return the day's top users by total cost."""
    return _sort_descending(
        _read_day(lake, "user_activity", day), "total_cost_usd", "user_id"
    ).limit(limit)


def conversation_stats_day(lake: Lake, day: date | None = None) -> DataFrame:
    """Return the day's conversation statistics."""
    return _read_day(lake, "conversation_stats", day)


def prompt_analytics_day(lake: Lake, day: date | None = None) -> DataFrame:
    """Return the day's prompt categories, sorted by submission count descending."""
    return _sort_descending(
        _read_day(lake, "prompt_analytics", day), "submission_count", "prompt_category"
    )


def feedback_summary_day(lake: Lake, day: date | None = None) -> DataFrame:
    """Return the day's feedback by type, most frequent first."""
    return _sort_descending(
        _read_day(lake, "feedback_summary", day), "count", "feedback_type"
    )


def feedback_categories_day(lake: Lake, day: date | None = None) -> DataFrame:
    """Return the day's feedback by category, most frequent first."""
    return _sort_descending(
        _read_day(lake, "feedback_categories", day), "count", "feedback_category"
    )


def _read_day(lake: Lake, table_name: str, day: date | None) -> DataFrame:
    return lake.gold[table_name].read([day] if day else list_gold_days(lake)[-1:])


def _sort_descending(
    df: DataFrame, metric_col: str, *tiebreaker_cols: str
) -> DataFrame:
    return df.orderBy(
        F.desc_nulls_last(metric_col), *map(F.asc_nulls_last, tiebreaker_cols)
    )
