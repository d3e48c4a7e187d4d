"""Tests for Gold metrics, using inputs small enough to verify by hand."""

from tests.support.events import (
    close,
    feedback,
    login,
    prompt,
    collect_records,
    response,
    create_silver_df,
    start,
    values,
)
from tokentide.layers import gold
from tokentide.schema.tables import GOLD_SCHEMAS


def test_every_builder_returns_its_declared_schema(spark):
    events_df = create_silver_df(spark)
    assert {
        name: table.build(events_df).dtypes for name, table in gold.GOLD_TABLES.items()
    } == {name: list(schema.items()) for name, schema in GOLD_SCHEMAS.items()}


def test_percentiles_are_observed_values_at_the_nearest_index(spark):
    events_df = create_silver_df(
        spark, *(response(total_latency_ms=ms) for ms in [*range(10, 101, 10), None])
    )
    columns = (
        "invocation_count",
        "avg_latency_ms",
        "p50_latency_ms",
        "p95_latency_ms",
        "p99_latency_ms",
    )
    assert values(gold.model_perf(events_df), *columns) == [
        (11, 55.0, 60.0, 100.0, 100.0)
    ]


def test_timeouts_are_neither_successes_nor_errors(spark):
    statuses = ("success", "error", "timeout")
    events_df = create_silver_df(
        spark,
        *(response(status=status, estimated_cost_usd=0.00005) for status in statuses),
    )
    columns = (
        "success_rate_pct",
        "error_rate_pct",
        "timeout_count",
        "total_cost_usd",
        "avg_cost_usd",
    )
    assert values(gold.model_perf(events_df), *columns) == [
        (33.33, 33.33, 1, 0.0002, 0.00005)
    ]


def test_user_metrics_are_null_for_missing_event_types(spark):
    (row,) = collect_records(
        gold.user_activity(
            create_silver_df(spark, login(login_status="locked", session_id=None))
        )
    )
    non_null_fields = {
        name: value
        for name, value in row.items()
        if value is not None and name != "event_date"
    }
    assert non_null_fields == {
        "user_id": "ada",
        "login_count": 1,
        "successful_logins": 0,
    }


def test_user_activity_uses_latest_successful_login_tier_and_counts_tokens_once(spark):
    events_df = create_silver_df(
        spark,
        login(at=1, subscription_tier="free"),
        login(at=2, subscription_tier="pro"),
        login(at=3, subscription_tier="enterprise", login_status="failure"),
        start(at=4, subscription_tier="enterprise"),
        prompt(at=5),
        response(at=6),
    )
    assert values(
        gold.user_activity(events_df), "subscription_tier", "total_input_tokens"
    ) == [("pro", 20)]


def test_conversation_turn_and_close_metrics_use_only_close_events(spark):
    events_df = create_silver_df(
        spark, start(), close(turn_count=2), close(turn_count=7, close_reason="timeout")
    )
    columns = (
        "total_conversations_started",
        "total_conversations_closed",
        "avg_turns",
        "max_turns",
        "user_closed_pct",
    )
    assert values(gold.conversation_stats(events_df), *columns) == [
        (1, 2, 4.5, 7, 50.0)
    ]
    assert values(
        gold.conversation_stats(create_silver_df(spark, login())), *columns
    ) == [(0, 0, None, None, None)]


def test_out_of_range_ratings_are_included_in_mean_but_not_histogram(spark):
    events_df = create_silver_df(
        spark,
        feedback(rating_value=5),
        feedback(rating_value=10),
        feedback(feedback_type="thumbs_up"),
    )
    assert values(
        gold.feedback_summary(events_df),
        "feedback_type",
        "count",
        "avg_rating",
        "rating_5",
    ) == [
        ("star_rating", 2, 7.5, 1),
        ("thumbs_up", 1, None, 0),
    ]


def test_extreme_costs_and_token_counts_are_aggregated_without_overflow_errors(spark):
    usage = [("a", 1e13, 1), ("a", 1.0, 1), ("b", 5e12, 2**62), ("b", 5e12, 2**62)]
    events_df = create_silver_df(
        spark,
        *(
            response(
                model_name=key,
                user_id=key,
                estimated_cost_usd=usd,
                prompt_token_count=tokens,
            )
            for key, usd, tokens in usage
        ),
    )
    for gold_df in (gold.model_perf(events_df), gold.user_activity(events_df)):
        assert values(gold_df, "total_input_tokens", "total_cost_usd") == [
            (2, 1e13 + 1),
            (2**63 - 1, 1e13),
        ]
