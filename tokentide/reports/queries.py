"""Entry points for running each report against a directory of extracts.

Each call first builds the layers its report needs, for all days, in a scratch lake.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.plans.aggregate import write_gold
from tokentide.plans.load import load, rebuild_days
from tokentide.reports import daily, events, loads, ranges
from tokentide.sources.extracts import open_extract
from tokentide.sources.lake import Lake, create_scratch_lake

DateRange = tuple[date, date]

REPORTING_PERIOD = (date(2026, 3, 1), date(2026, 4, 16))
MODEL_TREND_PERIOD = (date(2026, 3, 9), date(2026, 4, 12))
FEEDBACK_TREND_PERIOD = (date(2026, 3, 4), date(2026, 4, 12))
REPORTING_DAY = date(2026, 4, 8)


def daily_kpis(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Return daily KPIs joined from three Gold tables."""
    lake = _build_gold_lake(
        spark, data_dir, "model_perf", "feedback_summary", "conversation_stats"
    )
    return ranges.daily_kpis(lake, *period)


def model_reliability(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Models ranked from least to most reliable."""
    return ranges.model_reliability(
        _build_gold_lake(spark, data_dir, "model_perf"), *period
    )


def model_perf_trend(
    spark: SparkSession, data_dir: str, period: DateRange = MODEL_TREND_PERIOD
) -> DataFrame:
    """Return daily model performance for the period."""
    return ranges.model_perf_trend(
        _build_gold_lake(spark, data_dir, "model_perf"), *period
    )


def user_activity_trend(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the top 20 user-days by total cost for the period."""
    return ranges.user_activity_trend(
        _build_gold_lake(spark, data_dir, "user_activity"), *period
    )


def feedback_trend(
    spark: SparkSession, data_dir: str, period: DateRange = FEEDBACK_TREND_PERIOD
) -> DataFrame:
    """Return daily feedback summaries for the period."""
    return ranges.feedback_trend(
        _build_gold_lake(spark, data_dir, "feedback_summary"), *period
    )


def model_perf_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return model performance for a day (default: latest), sorted by invocation count descending."""
    return daily.model_perf_day(_build_gold_lake(spark, data_dir, "model_perf"), day)


def top_users_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the top 20 users by total cost for a day (default: latest)."""
    return daily.top_users_day(_build_gold_lake(spark, data_dir, "user_activity"), day)


def conversation_stats_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return conversation statistics for a day (default: latest)."""
    return daily.conversation_stats_day(
        _build_gold_lake(spark, data_dir, "conversation_stats"), day
    )


def prompt_analytics_day(
    spark: SparkSession, data_dir: str, day: date | None = REPORTING_DAY
) -> DataFrame:
    """Return prompt categories for a day, sorted by submission count descending."""
    return daily.prompt_analytics_day(
        _build_gold_lake(spark, data_dir, "prompt_analytics"), day
    )


def feedback_summary_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return feedback by type for a day (default: latest), most frequent first."""
    return daily.feedback_summary_day(
        _build_gold_lake(spark, data_dir, "feedback_summary"), day
    )


def feedback_categories_day(
    spark: SparkSession, data_dir: str, day: date | None = REPORTING_DAY
) -> DataFrame:
    """Return feedback by category for a day, most frequent first."""
    return daily.feedback_categories_day(
        _build_gold_lake(spark, data_dir, "feedback_categories"), day
    )


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and Gold from Bronze and return the days available in Gold."""
    lake = create_scratch_lake(spark, data_dir, bronze="bronze_events")
    rebuild_days(lake)
    return daily.available_dates(lake)


def data_quality(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Run a full load from the landing files and return daily data quality metrics."""
    lake = create_scratch_lake(spark, data_dir, landing="landing_files")
    load(lake)
    return loads.data_quality(lake, *period)


def latency_heatmap(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Return p95 response latency by day of week and hour of day."""
    return events.latency_heatmap(
        open_extract(spark, data_dir, "silver_events"), *period
    )


def feedback_latency(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Return user ratings by response latency bucket."""
    return events.feedback_latency(
        open_extract(spark, data_dir, "silver_events"), *period
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 events across all days and event types."""
    return events.recent_events(open_extract(spark, data_dir, "silver_events"))


def recent_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 feedback events across all days."""
    return events.recent_feedback(open_extract(spark, data_dir, "silver_events"))


def _build_gold_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    lake = create_scratch_lake(spark, data_dir, silver="silver_events")
    write_gold(lake, lake.silver.days(), table_names)
    return lake
