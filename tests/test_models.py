"""Tests for ML models: holdout performance, data leakage and handling of insufficient data."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests.support.events import (
    DAY,
    NEXT_DAY,
    create_df,
    prompt,
    collect_records,
    response,
    create_silver_df,
    values,
    write_parquet,
)
from tokentide.models import queries
from tokentide.models.churn import measure_churn, score_churn
from tokentide.models.dissatisfaction import (
    measure_dissatisfaction,
    score_dissatisfaction,
)
from tokentide.models.evaluation import publish, compute_roc_auc
from tokentide.models.forecast import (
    forecast_cost,
    forecast_total_cost,
    measure_forecast,
)
from tokentide.models.latency import measure_latency, score_latency
from tokentide.models.segments import user_segments
from tokentide.models.themes import comment_themes
from tokentide.operators.calendar import days_between
from tokentide.schema.legacy import LEGACY_EVENTS_SCHEMA
from tokentide.schema.tables import SILVER_SCHEMA
from tokentide.sources.extracts import read_silver


@pytest.fixture(scope="module")
def events(spark, samples):
    return read_silver(spark, str(samples / "sf0.1"))


def assert_same_scores(expected_df, actual_df, key_col, score_col):
    assert dict(values(actual_df, key_col, score_col)) == pytest.approx(
        dict(values(expected_df, key_col, score_col)), rel=1e-6
    )


def test_roc_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    rng = random.Random(5)
    rows = [
        {"probability": rng.randrange(9) / 8, "label": rng.choice([True, False, None])}
        for _ in range(200)
    ]
    positives, negatives = (
        [row["probability"] for row in rows if row["label"] is label]
        for label in (True, False)
    )
    expected = np.mean([(a > b) + (a == b) / 2 for a in positives for b in negatives])
    metrics = compute_roc_auc(
        create_df(spark, {"probability": "double", "label": "boolean"}, rows), "label"
    )
    assert metrics == pytest.approx(
        {"labelled_rows": len(positives + negatives), "area_under_roc": expected}
    )


def test_dissatisfaction_model_meets_auc_threshold_without_leakage(
    spark, events, tmp_path
):
    published = publish(
        score_dissatisfaction(events, queries.HOLDOUT_FROM),
        measure_dissatisfaction,
        str(tmp_path),
    )
    assert (
        published.quality["labelled_rows"] >= 2_000
        and published.quality["area_under_roc"] >= 0.68
    )
    assert (
        dict(values(spark.read.parquet(f"{tmp_path}/quality"), "measure", "value"))
        == published.quality
    )
    no_holdout_feedback_df = events.where(
        f"event_type != 'feedback' OR event_date < '{queries.HOLDOUT_FROM}'"
    )
    assert_same_scores(
        published.scores,
        score_dissatisfaction(no_holdout_feedback_df, queries.HOLDOUT_FROM),
        "event_id",
        "probability",
    )


def test_latency_model_beats_baseline_without_target_leakage(events):
    scores_df = score_latency(events, queries.HOLDOUT_FROM)
    metrics = measure_latency(scores_df)
    assert metrics["error"] <= 0.8 * metrics["baseline_error"]
    perturbed_df = events.selectExpr(
        "* EXCEPT (total_latency_ms, inference_latency_ms, queue_wait_ms, time_to_first_token_ms)",
        f"total_latency_ms * IF(event_date < '{queries.HOLDOUT_FROM}', 1, 9) AS total_latency_ms",
    )
    assert_same_scores(
        scores_df,
        score_latency(perturbed_df, queries.HOLDOUT_FROM),
        "event_id",
        "expected_latency_ms",
    )


def test_latency_model_handles_high_cardinality_model_names(spark):
    rng = random.Random(3)
    base_latencies = {f"model {i}": rng.uniform(100, 10_000) for i in range(300)}
    events = [
        response(
            event_date=day,
            model_name=name,
            response_token_count=token_count,
            total_latency_ms=int(ms * token_count**0.5),
        )
        for name, ms in base_latencies.items()
        for day in (DAY, NEXT_DAY)
        for token_count in rng.choices(range(20, 200), k=10)
    ]
    metrics = measure_latency(score_latency(create_silver_df(spark, *events), NEXT_DAY))
    assert metrics["error"] <= 0.8 * metrics["baseline_error"]


@pytest.mark.parametrize(
    "query", [queries.dissatisfaction_model, queries.latency_model, queries.churn_model]
)
def test_model_queries_write_scores_and_metrics(spark, samples, tmp_path, query):
    scores_df = query(spark, str(samples / "sf0.01"), results=str(tmp_path))
    assert scores_df.count() == spark.read.parquet(f"{tmp_path}/scores").count() > 0
    assert all(
        value > 0
        for value in values(spark.read.parquet(f"{tmp_path}/quality"), "value")
    )


def test_forecast_includes_actual_cost(spark, tmp_path):
    costs = [(-2, 1.0), (-1, 1.0), (0, 1.0), (1, 0.5), (1, 0.75), (3, None), (7, 2.0)]
    events = [response(at=day * 86_400, estimated_cost_usd=usd) for day, usd in costs]
    write_parquet(tmp_path / "silver_events.parquet", SILVER_SCHEMA, events)
    actual_costs = values(
        queries.cost_forecast(spark, str(tmp_path), DAY),
        "event_date",
        "actual_cost_usd",
    )
    assert actual_costs == list(
        zip(days_between(NEXT_DAY, DAY + timedelta(days=7)), [1.25, 0, 0, 0, 0, 0, 2.0])
    )


def test_churn_model_meets_auc_threshold_without_leakage(events):
    scores_df = score_churn(events, queries.CHURN_CUTOFF)
    assert measure_churn(scores_df)["area_under_roc"] >= 0.68
    history_df = events.where(f"event_date <= '{queries.CHURN_CUTOFF}'")
    assert_same_scores(
        scores_df,
        score_churn(history_df, queries.CHURN_CUTOFF),
        "user_id",
        "probability",
    )


def test_churn_feature_and_label_windows_are_fourteen_days(spark):
    activity_offsets = {"gone": (-14,), "stays": (-13, -2, -2, 14), "leaves": (0, 15)}
    events_df = create_silver_df(
        spark,
        *(
            prompt(at=day * 86_400, user_id=user)
            for user, days in activity_offsets.items()
            for day in days
        ),
    )
    actual = values(
        score_churn(events_df, DAY),
        "user_id",
        "active_days",
        "days_since_active",
        "churned",
    )
    assert actual == [("leaves", 1, 0, True), ("stays", 2, 2, False)]


def test_forecast_beats_previous_week_baseline_without_leakage(events):
    forecast_df = forecast_cost(events, queries.FORECAST_CUTOFF)
    metrics = measure_forecast(forecast_df)
    assert metrics["error_usd"] < metrics["baseline_error_usd"]
    history_only_forecast_df = forecast_cost(
        events.where(f"event_date <= '{queries.FORECAST_CUTOFF}'"),
        queries.FORECAST_CUTOFF,
    )
    columns = ("concat(model_name, event_date) AS key", "forecast_cost_usd")
    assert_same_scores(
        forecast_df.selectExpr(*columns),
        history_only_forecast_df.selectExpr(*columns),
        "key",
        "forecast_cost_usd",
    )


def test_forecast_captures_trend_and_seasonality_and_ignores_outliers():
    days = days_between(DAY, DAY + timedelta(days=41))
    true_costs = {
        day: 100 * 1.01**i * (0.6 if day.weekday() >= 5 else 1)
        for i, day in enumerate(days)
    }
    observed_costs = {day: true_costs[day] for day in days[:35]} | {
        days[30]: 5_000,
        days[33]: 0,
    }
    assert forecast_total_cost(observed_costs, days[35:]) == pytest.approx(
        [true_costs[day] for day in days[35:]], rel=0.04
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, samples, size
):
    users_pdf = queries.user_segments(spark, str(samples / size)).toPandas()
    features = (
        users_pdf[["prompts", "avg_prompt_chars", "cost_usd"]]
        .map(np.log1p)
        .join(users_pdf.filter(like="_share"))
    )
    scaled_features = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [
            scaled_features[users_pdf.segment == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[range(len(users_pdf)), users_pdf.segment].sum()
        <= 0.5 * (scaled_features**2).sum()
    )


def test_comment_themes_recover_known_topics_per_model(spark):
    """Use synthetic comments, including one whose keywords follow a long run of stop words."""
    topics = {
        "slow": ["lag", "wait", "spinner", "stalled"],
        "wrong": ["invented", "false", "mistake", "figure"],
        "rude": ["cold", "curt", "preachy", "stiff"],
    }
    rng = random.Random(6)
    comments = [
        (model, " the ".join(rng.sample(words, 3)))
        for model, words in topics.items()
        for _ in range(20)
    ]
    comments += [("slow", "it was " * 3_000 + "LAG, Spinner!"), ("rude", "?!")]
    rows = [
        {"event_type": "model_response", "event_id": model, "model_id": model}
        for model in topics
    ] + [
        {
            "event_type": "feedback",
            "event_id": str(i),
            "response_event_id": model,
            "feedback_text": text,
        }
        for i, (model, text) in enumerate(comments)
    ]
    themes = collect_records(
        comment_themes(create_df(spark, LEGACY_EVENTS_SCHEMA, rows * 2), themes=3)
    )
    actual = Counter(
        {
            (row["model_id"], frozenset((row["keywords"] or "").split())): row[
                "comments"
            ]
            for row in themes
        }
    )
    expected = {
        (model, frozenset(words)): 20 + (model == "slow")
        for model, words in topics.items()
    }
    assert actual == {**expected, ("rude", frozenset()): 1}


def test_models_fall_back_to_defaults_without_training_data(spark):
    events_df = create_silver_df(
        spark,
        prompt(event_date=NEXT_DAY),
        response(event_date=NEXT_DAY, model_name=None),
    )
    assert values(
        score_dissatisfaction(events_df, NEXT_DAY), "dissatisfied", "probability"
    ) == [(None, 0.5)]
    assert values(score_latency(events_df, NEXT_DAY), "expected_latency_ms") == [1.0]
    assert values(score_churn(events_df, NEXT_DAY), "probability") == [0.5]
    assert values(user_segments(events_df), "segment") == [0]
    assert (
        forecast_cost(events_df, DAY).isEmpty()
        and user_segments(create_silver_df(spark)).isEmpty()
    )
    assert comment_themes(create_df(spark, LEGACY_EVENTS_SCHEMA, [])).isEmpty()
