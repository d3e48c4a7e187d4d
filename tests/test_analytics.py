"""Brute-force checks for analyses with no SQL equivalent, and edge case tests for the rest."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support.events import (
    NOON,
    feedback,
    create_df,
    login,
    prompt,
    collect_records,
    response,
    create_silver_df,
    start,
    values,
)
from tests.support.tangled import generate_messy_events
from tokentide import cli
from tokentide.analytics import conversations, cost, reliability, sessions, users
from tokentide.analytics.feedback import rater_adjusted_scores
from tokentide.operators.sequences import SKEW_THRESHOLD_SETTING
from tokentide.schema.tables import MODEL_PRICES_SCHEMA, SILVER_SCHEMA


def deduplicate_events(events):
    latest_first = sorted(events, key=lambda event: event["event_date"], reverse=True)
    return {
        event["event_id"]: event
        for event in latest_first
        if event["event_id"] is not None
    }


def test_outcome_odds_match_markov_chain_absorption_probabilities(spark, crowded):
    events = generate_messy_events()
    conversation_events = [
        e
        for e in deduplicate_events(events).values()
        if e.get("conversation_id") and e["event_timestamp"]
    ]
    paths = defaultdict(list)
    for event in sorted(
        conversation_events,
        key=lambda event: (event["event_timestamp"], event["event_id"]),
    ):
        state_by_type = {
            "model_response": f"response:{event.get('status') or 'unknown'}",
            "conversation_closed": f"closed:{event.get('close_reason') or 'unknown'}",
        }
        paths[event["conversation_id"]].append(
            state_by_type.get(event["event_type"], event["event_type"])
        )
    transitions = defaultdict(Counter)
    for path in paths.values():
        for state, next_state in zip(path, [*path[1:], "abandoned"]):
            if not state.startswith("closed:"):
                transitions[state][next_state] += 1

    states = sorted(
        {
            *transitions,
            *(next_state for counts in transitions.values() for next_state in counts),
        }
    )
    transition_matrix = np.array(
        [
            [
                (
                    transitions[a][b] / transitions[a].total()
                    if a in transitions
                    else a == b
                )
                for b in states
            ]
            for a in states
        ]
    )
    limiting_matrix = np.linalg.matrix_power(transition_matrix, 4_096)
    expected = [
        (
            state,
            outcome,
            transitions[state].total(),
            pytest.approx(limiting_matrix[row, column], abs=1e-9),
        )
        for row, state in enumerate(states)
        for column, outcome in enumerate(states)
        if state in transitions and outcome not in transitions
    ]
    odds_df = conversations.conversation_outcome_odds(
        create_df(spark, SILVER_SCHEMA, events)
    )
    assert values(odds_df, *odds_df.columns) == expected


def test_adjusted_scores_match_dense_ridge_regression(spark):
    events = generate_messy_events()
    events_by_id = deduplicate_events(events)
    observations = []
    for event in events_by_id.values():
        thumbs_rating = {"thumbs_up": 5, "thumbs_down": 1}.get(
            event.get("feedback_type")
        )
        rating = (
            thumbs_rating
            if event.get("rating_value") is None
            else event["rating_value"]
        )
        model = events_by_id.get(event.get("response_id"), {}).get("model_name")
        if rating in range(1, 6) and model is not None:
            observations.append((event["user_id"], model, rating))
    raters, models, ratings = map(np.array, zip(*observations))
    model_names = np.unique(models)
    design_matrix = np.hstack(
        [raters[:, None] == np.unique(raters), models[:, None] == model_names]
    ).astype(float)
    offsets = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ (ratings - ratings.mean()),
    )

    scores = {
        row.pop("model_name"): row
        for row in collect_records(
            rater_adjusted_scores(create_df(spark, SILVER_SCHEMA, events))
        )
    }
    assert sorted(scores) == list(model_names)
    for name, offset in zip(model_names, offsets[-len(model_names) :]):
        model_mask = models == name
        expected = [
            model_mask.sum(),
            len(set(raters[model_mask])),
            ratings[model_mask].mean(),
            ratings.mean() + offset,
        ]
        assert list(scores[name].values()) == pytest.approx(expected, abs=1e-9)


def test_failed_login_streak_gap_threshold_is_inclusive(spark):
    failures = [
        login(at=offset, login_status="failure")
        for offset in (0, 600, 1_200, 1_800.001, 1_801, 1_802)
    ]
    streaks_df = users.failed_login_streaks(
        create_silver_df(spark, *failures, login(at=2_402))
    )
    assert values(streaks_df, "first_event_id", "attempts", "then_succeeded") == [
        (failures[0]["event_id"], 3, False),
        (failures[3]["event_id"], 3, True),
    ]


@pytest.mark.parametrize("steps_per_slice", [1, 3, 100])
def test_funnel_allows_timestamp_ties_and_ignores_out_of_order_stages(
    spark, configure, monkeypatch, steps_per_slice
):
    configure(SKEW_THRESHOLD_SETTING, steps_per_slice)
    monkeypatch.setattr(sessions, "_MOST_STEPS_PER_SLICE", steps_per_slice)
    tied_events = [
        make_event(session_id="tied")
        for make_event in (feedback, response, prompt, start, login)
    ]
    out_of_order_events = [
        login(),
        prompt(at=1),
        start(at=2),
        response(at=3),
        feedback(at=4),
    ]
    funnel_df = sessions.session_funnel(
        create_silver_df(spark, *tied_events, *out_of_order_events)
    )
    assert values(funnel_df, "stage_no", "session_count") == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_peak_concurrency_fills_idle_hours_and_counts_boundary_overlap(spark):
    events_df = create_silver_df(
        spark, login(), prompt(at=7_200), login(at=7_200, session_id="s2")
    )
    peaks_df = sessions.peak_concurrency(events_df)
    hourly_rows = values(
        peaks_df, "hour_start", "open_sessions", "started_sessions", "peak_sessions"
    )
    assert hourly_rows == [
        (NOON, 1, 1, 1),
        (NOON + timedelta(hours=1), 1, 0, 1),
        (NOON + timedelta(hours=2), 2, 1, 2),
    ]


def test_incidents_merge_within_four_hours_and_break_ties_by_min_error_code(spark):
    error_codes = ("NETWORK_ERROR", "GPU_OOM")
    failures = [
        response(at=hour * 3_600, status="error", error_code=code)
        for hour in (0, 4, 9)
        for code in error_codes
    ]
    incidents_df = reliability.error_incidents(
        create_silver_df(spark, *failures, response(at=3_600))
    )
    assert values(incidents_df, "bad_hours", "responses", "top_error_code") == [
        (1, 2, "GPU_OOM"),
        (2, 4, "GPU_OOM"),
    ]


def test_token_cost_rounds_half_up_and_is_null_for_unknown_models(spark):
    prices_df = create_df(
        spark,
        MODEL_PRICES_SCHEMA,
        [{"model_name": "small", "input_usd_per_1k": 0.0001, "output_usd_per_1k": 0.0}],
    )
    rounding_tie_event = response(prompt_token_count=25, estimated_cost_usd=0.000003)
    cost_df = cost.token_cost(
        create_silver_df(spark, rounding_tie_event, response(model_name="Small")),
        prices_df,
    )
    assert values(cost_df, "priced_cost_usd", "difference_usd") == [
        (None, None),
        (0.000003, 0.0),
    ]


@pytest.mark.parametrize("analysis", cli.ANALYSES)
def test_empty_input_returns_no_rows(spark, analysis):
    assert analysis(create_silver_df(spark)).isEmpty()
