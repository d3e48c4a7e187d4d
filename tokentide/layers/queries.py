"""Run each layer's transforms on a directory of extracts without persisting the results."""

from pyspark.sql import DataFrame, SparkSession

from tokentide.layers import gold, silver
from tokentide.sources.extracts import read_extract, read_silver


def silver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicate, rejected and valid Bronze rows."""
    bronze_df = read_extract(spark, data_dir, "bronze_events")
    return silver.count_validation_outcomes(
        bronze_df, silver.deduplicate_and_validate(bronze_df)
    )


def model_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, errors, latency percentiles, tokens and cost per model and provider."""
    return gold.model_perf(read_silver(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily logins, requests, tokens, cost, sessions and latest tier."""
    return gold.user_activity(read_silver(spark, data_dir))


def conversation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily conversation starts, closes, turns and durations."""
    return gold.conversation_stats(read_silver(spark, data_dir))


def prompt_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prompt volume and size per category."""
    return gold.prompt_analytics(read_silver(spark, data_dir))


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feedback counts, mean rating and rating histogram per feedback type."""
    return gold.feedback_summary(read_silver(spark, data_dir))


def feedback_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feedback counts and mean rating per feedback category."""
    return gold.feedback_categories(read_silver(spark, data_dir))
