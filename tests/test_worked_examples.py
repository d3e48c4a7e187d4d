"""Check each analysis against hand-calculated results on small synthetic inputs. Most cover a tie and a null."""

from datetime import timedelta

import pytest

from tests.support.events import (
    DAY,
    NEXT_DAY,
    NOON,
    close,
    feedback,
    create_df,
    login,
    prompt,
    response,
    create_silver_df,
    start,
    values,
)
from tokentide.analytics import (
    conversations,
    cost,
    latency,
    reliability,
    sessions,
    users,
)
from tokentide.analytics.feedback import feedback_by_model, feedback_by_prompt_category
from tokentide.schema.legacy import LEGACY_EVENTS_SCHEMA

HOURS, DAYS = 3_600, 86_400


def date_at(offset):
    return DAY + timedelta(days=offset)


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def assert_rows(result_df, *expected):
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert values(result_df, *result_df.columns) == approx_rows


def test_latency_stages_by_hour(spark):
    def make_response(at, total_ms, queue_ms, inference_ms):
        return response(
            at=at,
            total_latency_ms=total_ms,
            queue_wait_ms=queue_ms,
            inference_latency_ms=inference_ms,
        )

    events = [
        make_response(0, 100, 10, 80),
        make_response(DAYS, 100, 30, 90),
        make_response(HOURS, 400, 0, 300),
        make_response(0, 9, None, 9),
    ]
    assert_rows(
        latency.latency_stages_by_hour(create_silver_df(spark, *events)),
        ("small", 12, 2, 100.0, 20.0, 85.0, -5.0, 0.5),
        ("small", 13, 1, 400.0, 0.0, 300.0, 100.0, 2.0),
    )


def test_latency_trend(spark):
    latencies = [(0, 100), (0, 100), (6, 160), (7, 170), (7, None)]
    events = [response(at=days * DAYS, total_latency_ms=ms) for days, ms in latencies]
    assert_rows(
        latency.latency_trend(
            create_silver_df(spark, *events, response(model_name=None))
        ),
        (None, DAY, 1, 700.0, 700.0, None),
        ("small", DAY, 2, 100.0, 100.0, 10.0),
        ("small", date_at(6), 1, 160.0, 120.0, 10.0),
        ("small", date_at(7), 1, 170.0, 165.0, 10.0),
    )


def test_latency_anomalies(spark):
    """The daily medians have a median of 100 and a median absolute deviation of 10, so 150 is just within the threshold."""
    latencies = [*enumerate([90, 100, 100, 100, 110, 150, 160]), (6, 900), (6, None)]
    events = [response(at=days * DAYS, total_latency_ms=ms) for days, ms in latencies]
    assert_rows(
        latency.latency_anomalies(create_silver_df(spark, *events)),
        ("east", timestamp_at(6 * DAYS), 2, 160, 100, 10, 6.0),
    )


def test_generation_speed(spark):
    events = create_silver_df(
        spark,
        *(
            response(
                time_to_first_token_ms=ms,
                response_token_count=5,
                inference_latency_ms=50,
            )
            for ms in (80, 80, 90)
        ),
        response(time_to_first_token_ms=400, response_token_count=None),
        response(time_to_first_token_ms=0, status="error"),
    )
    speed_df = latency.generation_speed(events)
    metrics_df = speed_df.select(
        "server_instance_type",
        "responses",
        "median_ttft_ms",
        "p95_ttft_ms",
        "tokens_per_second",
    )
    assert_rows(metrics_df, (None, 4, 80, 400, 100.0))


def test_server_health(spark):
    events = create_silver_df(
        spark,
        response(server_id="a", status="error", queue_wait_ms=None),
        response(server_id="a", status="timeout", queue_wait_ms=10),
        response(server_id="a", queue_wait_ms=20, total_latency_ms=None),
        response(status="rate_limited", total_latency_ms=800),
    )
    assert_rows(
        reliability.server_health(events),
        ("server_id", None, 1, 0, 0, 1, 0.0, 100.0, 30.0, 600.0, 800),
        ("server_id", "a", 3, 1, 1, 0, 100 / 3, 200 / 3, 15.0, 600.0, 700),
        ("server_instance_type", None, 4, 1, 1, 1, 25.0, 75.0, 20.0, 600.0, 800),
        ("server_region", "east", 4, 1, 1, 1, 25.0, 75.0, 20.0, 600.0, 800),
    )


def test_error_breakdown(spark):
    oom_responses = [response(status="error", error_code="GPU_OOM") for _ in range(2)]
    other_responses = [
        response(status="timeout", estimated_cost_usd=None),
        response(status=None),
        response(),
    ]
    assert_rows(
        reliability.error_breakdown(
            create_silver_df(spark, *oom_responses, *other_responses)
        ),
        ("small", "error", "GPU_OOM", 2, 1, 200 / 3, 40.0, 0.5),
        ("small", "timeout", None, 1, 1, 100 / 3, 20.0, 0.0),
    )


def test_model_version_comparison(spark):
    responses = [
        ("v10", "success", 300),
        ("v10", "success", 300),
        ("v10", "success", 100),
        ("v9", "success", 150),
    ]
    responses += [
        ("v9", "error", 1),
        ("v9", "success", None),
        ("v9", None, 1),
        (None, "success", 1),
    ]
    common_fields = {"event_type": "model_response", "event_date": DAY, "model_id": "m"}
    rows = [
        common_fields
        | dict(zip(("model_version", "status", "total_latency_ms"), field_values))
        for field_values in responses
    ]
    assert_rows(
        reliability.model_version_comparison(
            create_df(spark, LEGACY_EVENTS_SCHEMA, rows)
        ),
        ("m", "v10", DAY, 2, 100.0, 100, None, None, None),
        ("m", "v9", DAY, 4, 50.0, 150, "v10", 100.0, 50),
    )


def test_daily_active_users(spark):
    events = create_silver_df(
        spark,
        login(),
        login(),
        login(country_code=None),
        login(user_id="bob", login_status="locked"),
    )
    assert_rows(
        users.daily_active_users(events).filter(
            "grouped_by IN ('total', 'country_code')"
        ),
        (DAY, "country_code", None, None, None, 1, 1, 0),
        (DAY, "country_code", None, None, "NZ", 1, 3, 1),
        (DAY, "total", None, None, None, 1, 4, 1),
    )


def test_segment_usage(spark):
    logins = [
        login(event_id="b"),
        login(event_id="a", subscription_tier="free"),
        login(event_timestamp=None),
    ]
    events = create_silver_df(
        spark,
        *logins,
        prompt(),
        response(),
        response(session_id=None, estimated_cost_usd=None),
    )
    assert_rows(
        users.segment_usage(events)
        .filter("dimension = 'subscription_tier'")
        .drop("dimension"),
        (None, 1, 0, 1, 20, 60, 0.0),
        ("free", 1, 1, 1, 20, 60, 0.25),
    )


def test_tier_history(spark):
    tiers = [
        (0, "a", "free"),
        (5, "b", "free"),
        (9, None, "pro"),
        (9, "c", "free"),
        (20, "d", None),
    ]
    events = [
        login(at=at, event_id=event_id, subscription_tier=tier)
        for at, event_id, tier in tiers
    ]
    assert_rows(
        users.tier_history(
            create_silver_df(spark, *events, login(at=2, login_status="failure"))
        ),
        ("ada", 1, "free", None, NOON, timestamp_at(9), 2),
        ("ada", 2, "pro", "free", timestamp_at(9), timestamp_at(9), 1),
        ("ada", 3, "free", "pro", timestamp_at(9), None, 1),
    )


def test_login_failures(spark):
    failed_logins = [
        login(login_status="failure", failure_reason="invalid_password", user_id=user)
        for user in "aab"
    ]
    assert_rows(
        users.login_failures(
            create_silver_df(
                spark, *failed_logins, login(login_status="locked"), login()
            )
        ),
        ("tablet", "ios", "failure", "invalid_password", 3, 2, 60.0),
        ("tablet", "ios", "locked", None, 1, 1, 20.0),
    )


def test_retention_cohorts(spark):
    logins = [
        login(at=days * DAYS, user_id=user)
        for user, days in (("a", 0), ("a", 5), ("b", 5), ("a", 6), ("c", 6))
    ]
    monday, next_monday = date_at(-1), date_at(6)
    assert_rows(
        users.retention_cohorts(
            create_silver_df(
                spark, *logins, login(at=13 * DAYS, user_id="b", login_status=None)
            )
        ),
        (monday, 0, 2, 2, 100.0),
        (monday, 1, 2, 1, 50.0),
        (monday, 2, 2, 0, 0.0),
        (next_monday, 0, 1, 1, 100.0),
        (next_monday, 1, 1, 0, 0.0),
    )


def test_conversation_rollup(spark):
    events = create_silver_df(
        spark,
        *(
            start(at=9, event_id="a"),
            close(at=9, event_id="b"),
            prompt(),
            feedback(event_timestamp=None),
        ),
        *(
            response(at=1, user_id="Zoe", session_id="s2"),
            response(at=2, status="error", estimated_cost_usd=None),
        ),
        *(
            close(conversation_id="c2", event_timestamp=None),
            start(conversation_id="c2"),
            login(),
        ),
    )
    assert_rows(
        conversations.conversation_rollup(events),
        (
            "c1",
            "Zoe",
            2,
            NOON,
            timestamp_at(9),
            1,
            2,
            1,
            1,
            40,
            120,
            0.25,
            True,
            "user_closed",
        ),
        ("c2", "ada", 1, NOON, NOON, 0, 0, 0, 0, 0, 0, 0.0, False, None),
    )


def test_prompt_response_turns(spark):
    events = create_silver_df(
        spark,
        *(prompt(event_id="p1"), prompt(event_id="p2"), response(event_id="a1")),
        *(
            prompt(at=5, event_id="p3"),
            response(at=5.5, event_id=None),
            response(at=6.0019, event_id="a2"),
        ),
    )
    turns_df = conversations.prompt_response_turns(events)
    assert_rows(
        turns_df.select("prompt_event_id", "turn_no", "response_event_id", "wait_ms"),
        ("p1", 1, None, None),
        ("p2", 2, "a1", 0),
        ("p3", 3, "a2", 1001),
    )


def test_feedback_by_model(spark):
    star_rating = feedback(response_id="r", rating_value=9)
    feedback_events = [
        star_rating,
        star_rating | {"event_date": NEXT_DAY},
        feedback(response_id="r", feedback_type="thumbs_down"),
    ]
    responses = [response(event_id="r"), response(), response(model_name=None)]
    assert_rows(
        feedback_by_model(
            create_silver_df(
                spark,
                *responses,
                *feedback_events,
                feedback(response_id="r"),
                feedback(rating_value=1),
            )
        ),
        (None, 1, 0, 0.0, 0, 0, None),
        ("small", 2, 1, 50.0, 3, 2, 5.0),
    )


def test_feedback_by_prompt_category(spark):
    events = create_silver_df(
        spark,
        *(
            prompt(event_id="y"),
            prompt(event_id="z", prompt_category="coding"),
            prompt(at=1),
        ),
        *(
            response(event_id="tied"),
            response(event_id="untimed", event_timestamp=None),
        ),
        *(
            feedback(response_id="tied", rating_value=2),
            feedback(response_id="tied", feedback_type="thumbs_up"),
        ),
        feedback(response_id="untimed"),
    )
    assert_rows(
        feedback_by_prompt_category(events),
        (None, 1, 0, 0, None),
        ("coding", 2, 2, 1, 3.5),
    )


def test_cost_change(spark):
    costs = [
        (0, "small", 1.0),
        (0, "small", None),
        *[(1, "small", 1.0)] * 3,
        (1, None, 2.0),
    ]
    events = [
        response(at=days * DAYS, model_name=model, estimated_cost_usd=usd)
        for days, model, usd in costs
    ]
    assert_rows(
        cost.cost_change(create_silver_df(spark, *events)),
        (NEXT_DAY, None, 1, 2.0, 2.0, 2.0, 0.0, 400.0, 50.0),
        (NEXT_DAY, "small", 3, 3.0, 2.0, 0.5, 1.5, 400.0, 50.0),
    )


def test_cost_spike_drilldown(spark):
    """Daily cost rises by exactly 20% on the second day and by just under 20% on the third."""
    costs = [
        (0, "east", 10.0),
        (1, "east", 6.0),
        (1, "west", 3.0),
        (1, None, 3.0),
        (2, "east", 14.399999),
    ]
    events = [
        response(at=days * DAYS, server_region=region, estimated_cost_usd=usd)
        for days, region, usd in costs
    ]
    assert_rows(
        cost.cost_spike_drilldown(create_silver_df(spark, *events)),
        (NEXT_DAY, "model_name", 1, "small", 12.0, 10.0, 2.0, 100.0),
        (NEXT_DAY, "server_region", 1, "west", 3.0, 0.0, 3.0, 150.0),
        (NEXT_DAY, "server_region", 2, None, 3.0, 0.0, 3.0, 150.0),
        (NEXT_DAY, "user_id", 1, "ada", 12.0, 10.0, 2.0, 100.0),
    )


def test_cost_by_tier(spark):
    logins = [
        login(at=1, subscription_tier="free"),
        login(at=3),
        login(user_id="bob"),
        login(login_status="failure"),
    ]
    responses = [
        *(response(at=at) for at in (0, 2, 3, 4)),
        response(user_id="bob", estimated_cost_usd=None),
    ]
    assert_rows(
        cost.cost_by_tier(create_silver_df(spark, *logins, *responses)),
        (DAY, None, 1, 1, 0.25, 0.25),
        (DAY, "free", 1, 1, 0.25, 0.25),
        (DAY, "pro", 2, 3, 0.5, 0.25),
    )


def test_session_threads(spark):
    id_pairs = [
        ("c", "1"),
        ("b", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("1", None),
        (None, "2"),
    ]
    events = create_silver_df(
        spark,
        *(
            prompt(session_id=session, conversation_id=conversation)
            for session, conversation in id_pairs
        ),
    )
    assert_rows(
        sessions.session_threads(events),
        ("1", "1", 1, 0),
        *((session, "a", 3, 2) for session in "abc"),
    )
