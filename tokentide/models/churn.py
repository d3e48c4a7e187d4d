"""Churn prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import total
from tokentide.functions.sql import literal, named_columns, only_if
from tokentide.models.evaluation import QualityMetrics, compute_roc_auc
from tokentide.models.fitting import log_size, with_probability
from tokentide.runtime import checkpoint, stored

WINDOW_DAYS = 14

_FEATURES = (
    log_size("active_days"),
    log_size("days_since_active"),
    log_size("events"),
    "failures / events",
)


def score_churn(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``probability`` that each user active in the two weeks up to ``cutoff`` is inactive for the next two.

    ``churned`` is the observed outcome, based on the available events. Every earlier day is used as a
    training cutoff if its labels are known by ``cutoff`` and the events cover its two-week lookback window.
    The latest day with known labels is used even if its lookback window is incomplete.
    """
    user_days = stored(
        events.filter(f"event_date <= {literal(cutoff + timedelta(days=WINDOW_DAYS))}")
        .groupBy("user_id", "event_date")
        .agg(
            *named_columns(
                events="count(*)", failures=f"count_if({event.IS_FAILED_RESPONSE})"
            )
        )
    )
    train_end = cutoff - timedelta(days=WINDOW_DAYS)
    (train_start,) = user_days.selectExpr(
        f"least(min(event_date) + {WINDOW_DAYS - 1}, {literal(train_end)})"
    ).first()
    is_current = f"cutoff = {literal(cutoff)}"
    is_training = f"cutoff BETWEEN {literal(train_start)} AND {literal(train_end)}"
    histories = checkpoint(
        _build_user_histories(user_days).filter(f"{is_current} OR {is_training}")
    )
    scored = with_probability(
        histories.filter(is_current),
        histories.filter(is_training),
        "churned",
        _FEATURES,
    )
    return scored.select(
        "user_id", "active_days", "days_since_active", "churned", "probability"
    )


def _build_user_histories(user_days: DataFrame) -> DataFrame:
    """Build activity features and the churn label for each ``cutoff`` date and recently active user."""
    in_lookback = "days_before >= 0"
    histories = (
        user_days.selectExpr(
            "*", f"explode(sequence(-{WINDOW_DAYS}, {WINDOW_DAYS - 1})) AS days_before"
        )
        .selectExpr("*", "event_date + days_before AS cutoff")
        .groupBy("user_id", "cutoff")
        .agg(
            *named_columns(
                active_days=f"count_if({in_lookback})",
                days_since_active=f"min({only_if(in_lookback, 'days_before')})",
                events=total(only_if(in_lookback, "events")),
                failures=total(only_if(in_lookback, "failures")),
                churned=f"bool_and({in_lookback})",
            )
        )
    )
    return histories.filter("active_days > 0")


def measure_churn(scores: DataFrame) -> QualityMetrics:
    """Compute the ROC AUC of the scores against observed churn."""
    return compute_roc_auc(scores, "churned")
