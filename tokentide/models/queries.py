"""Train each model on a directory of extracts and return its scores.

Predictions and holdout metrics are written to ``scores`` and ``quality`` under ``results``, which is a new
directory and defaults to a scratch directory. The metrics are also logged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.models import segments
from tokentide.models.churn import measure_churn, score_churn
from tokentide.models.dissatisfaction import (
    measure_dissatisfaction,
    score_dissatisfaction,
)
from tokentide.models.evaluation import publish
from tokentide.models.forecast import forecast_cost, measure_forecast
from tokentide.models.latency import measure_latency, score_latency
from tokentide.models.themes import comment_themes
from tokentide.runtime import create_scratch_dir
from tokentide.sources.extracts import read_extract, read_silver

HOLDOUT_FROM = date(2026, 4, 6)
CHURN_CUTOFF = date(2026, 4, 1)
FORECAST_CUTOFF = date(2026, 4, 8)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by prompt count, length, category and cost."""
    return segments.user_segments(read_silver(spark, data_dir))


def dissatisfaction_model(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    results: str | None = None,
) -> DataFrame:
    """Predict the probability of user dissatisfaction for each holdout response."""
    scores = score_dissatisfaction(read_silver(spark, data_dir), holdout_from)
    return publish(
        scores, measure_dissatisfaction, results or create_scratch_dir(spark)
    ).scores


def latency_model(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    results: str | None = None,
) -> DataFrame:
    """Return predicted and actual latency for each holdout response."""
    scores = score_latency(read_silver(spark, data_dir), holdout_from)
    return publish(
        scores, measure_latency, results or create_scratch_dir(spark)
    ).scores.drop("baseline_latency_ms")


def churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CHURN_CUTOFF,
    results: str | None = None,
) -> DataFrame:
    """Predict the probability that each recently active user is inactive for the next two weeks."""
    scores = score_churn(read_silver(spark, data_dir), cutoff)
    return publish(scores, measure_churn, results or create_scratch_dir(spark)).scores


def cost_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    results: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily cost per model for the week after ``cutoff``."""
    forecast = forecast_cost(read_silver(spark, data_dir), cutoff)
    return publish(
        forecast, measure_forecast, results or create_scratch_dir(spark)
    ).scores.drop("baseline_cost_usd")


def feedback_comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring themes in feedback comments, broken down by model."""
    return comment_themes(read_extract(spark, data_dir, "legacy_events"))
