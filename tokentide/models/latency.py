"""Predict response latency to help identify unusually slow responses."""

from datetime import date
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.sql import literal, named_columns
from tokentide.functions.utc import hour_of_day
from tokentide.models.evaluation import QualityMetrics
from tokentide.models.fitting import (
    CATEGORY_HASH_BUCKETS,
    log_size,
    standardise_features,
    with_features,
)
from tokentide.operators.dedup import deduplicate_events
from tokentide.operators.joins import join_null_safe
from tokentide.operators.quantiles import LOWER_MEDIAN, exact_quantiles
from tokentide.runtime import checkpoint

_CATEGORICAL_FEATURES = (
    "model_name",
    "model_provider",
    "server_region",
    "server_instance_type",
    "hour",
)
_TOKEN_COUNTS = ("prompt_token_count", "response_token_count")
_SIZE_FEATURES = (
    *map(log_size, _TOKEN_COUNTS),
    f"pow({log_size('response_token_count')}, 2)",
)
_PRIOR_OBSERVATIONS = 0.5


def score_latency(
    events: DataFrame, holdout_from: date, slots: int = CATEGORY_HASH_BUCKETS
) -> DataFrame:
    """Return actual and predicted latency for each successful response on or after ``holdout_from``.

    Log latency is regressed on model, hardware, region, hour and token counts using earlier days.
    The log transform makes the effects multiplicative and limits the influence of outliers.
    ``baseline_latency_ms`` is the per-model median over the training period. ``slots``, the number of
    hash buckets, should be well above the number of distinct models, regions and hardware types.
    """
    responses = deduplicate_events(
        events.selectExpr("*", f"string({hour_of_day('event_timestamp')}) AS hour"),
        [
            "event_id",
            "event_date",
            "total_latency_ms",
            *_CATEGORICAL_FEATURES,
            *_TOKEN_COUNTS,
        ],
        f"{event.IS_SUCCESSFUL_RESPONSE} AND event_timestamp IS NOT NULL AND total_latency_ms > 0",
    )
    train_df = checkpoint(
        responses.filter(f"event_date < {literal(holdout_from)}").selectExpr(
            *_CATEGORICAL_FEATURES,
            *_TOKEN_COUNTS,
            "total_latency_ms",
            "ln(total_latency_ms) AS label",
        )
    )
    holdout_df = responses.filter(f"event_date >= {literal(holdout_from)}")

    train_count, min_latency, median_latency, max_latency = train_df.selectExpr(
        "count(*)",
        "coalesce(min(total_latency_ms), 1)",
        "coalesce(percentile_approx(total_latency_ms, 0.5), 1)",
        "coalesce(max(total_latency_ms), 1)",
    ).first()
    if min_latency == max_latency:
        predictions = holdout_df.selectExpr("*", f"ln({median_latency}) AS prediction")
    else:
        encode = partial(
            with_features,
            amounts=standardise_features(train_df, _SIZE_FEATURES),
            categories=_CATEGORICAL_FEATURES,
            slots=slots,
        )
        regression = LinearRegression(
            regParam=_PRIOR_OBSERVATIONS / train_count, standardization=False, tol=1e-4
        )
        predictions = regression.fit(encode(train_df)).transform(encode(holdout_df))

    medians = exact_quantiles(
        train_df,
        ["model_name"],
        "total_latency_ms",
        {"model_median": LOWER_MEDIAN},
        totals={},
    )
    return join_null_safe(predictions, medians, ["model_name"], "left").selectExpr(
        "event_id",
        "model_name",
        "total_latency_ms",
        f"least(greatest(exp(prediction), {min_latency}), {max_latency}) AS expected_latency_ms",
        f"coalesce(model_median, {median_latency}) AS baseline_latency_ms",
    )


def measure_latency(scores: DataFrame) -> QualityMetrics:
    """Compute the mean absolute log error for the model and the baseline."""
    metrics = named_columns(
        responses="count(*)",
        error="avg(abs(ln(expected_latency_ms / total_latency_ms)))",
        baseline_error="avg(abs(ln(baseline_latency_ms / total_latency_ms)))",
    )
    return scores.select(*metrics).first().asDict()
