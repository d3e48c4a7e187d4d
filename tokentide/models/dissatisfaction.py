"""User dissatisfaction prediction for responses, including the many unrated ones."""

from datetime import date

from pyspark.sql import DataFrame

from tokentide.analytics.feedback import get_responses_and_feedback
from tokentide.functions import events as event
from tokentide.functions.sql import literal, named_columns, only_if
from tokentide.models.evaluation import QualityMetrics, compute_roc_auc
from tokentide.models.fitting import log_size, with_probability
from tokentide.runtime import checkpoint

_CATEGORICAL_FEATURES = ("model_name", "status")
_NUMERIC_FEATURES = ("total_latency_ms", "prompt_token_count", "response_token_count")

# Shrinkage strength: a user's rating bias (``habit``) gets half weight at this many ratings.
_HISTORY_PRIOR_WEIGHT = 8


def score_dissatisfaction(events: DataFrame, holdout_from: date) -> DataFrame:
    """Predict the ``probability`` of a rating of 2 or less for each response on or after ``holdout_from``.

    Training uses only responses and feedback dated before that day. ``dissatisfied`` is the observed
    label from feedback across all dates, and is null for unrated responses.
    """
    responses_and_feedback = get_responses_and_feedback(
        events, "event_date", "user_id", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES
    )
    is_training = f"event_date < {literal(holdout_from)}"
    labels = (
        responses_and_feedback.filter(event.IS_FEEDBACK)
        .groupBy(*named_columns(event_id="response_id"))
        .agg(
            *named_columns(
                dissatisfied=f"min(rating) <= {event.MAX_NEGATIVE_RATING}",
                known_label=f"min({only_if(is_training, 'rating')}) <= {event.MAX_NEGATIVE_RATING}",
            )
        )
    )
    responses = responses_and_feedback.filter(event.IS_RESPONSE).join(
        labels, "event_id", "left"
    )
    labelled_responses = responses.filter(f"{is_training} AND known_label IS NOT NULL")
    labelled_df = checkpoint(
        labelled_responses.select(
            "user_id", "known_label", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES
        )
    )

    base_rate = labelled_df.selectExpr("coalesce(avg(int(known_label)), 0D)").first()[0]
    residual = f"(int(known_label) - {literal(base_rate)})"
    user_stats = checkpoint(
        labelled_df.groupBy("user_id").agg(
            *named_columns(ratings="count(*)", surprises=f"sum({residual})")
        )
    )
    # Leave-one-out encoding: exclude each row's own label from its user's rating bias to avoid target leakage.
    train_df = labelled_df.join(user_stats, "user_id").selectExpr(
        "*",
        f"(surprises - {residual}) / (ratings - 1 + {_HISTORY_PRIOR_WEIGHT}) AS habit",
    )
    holdout_df = (
        responses.filter(f"NOT {is_training}")
        .join(user_stats, "user_id", "left")
        .selectExpr(
            "*",
            f"coalesce(surprises / (ratings + {_HISTORY_PRIOR_WEIGHT}), 0) AS habit",
        )
    )
    numeric_features = ["habit", *map(log_size, _NUMERIC_FEATURES)]
    scored = with_probability(
        holdout_df,
        checkpoint(train_df),
        "known_label",
        numeric_features,
        _CATEGORICAL_FEATURES,
    )
    return scored.select("event_id", "dissatisfied", "probability")


def measure_dissatisfaction(scores: DataFrame) -> QualityMetrics:
    """Compute the ROC AUC of the scores on the rated holdout responses."""
    return compute_roc_auc(scores, "dissatisfied")
