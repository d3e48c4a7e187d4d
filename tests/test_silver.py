"""Tests for event deduplication and validation in the silver layer."""

from tests.support.events import (
    NEXT_DAY,
    create_bronze_df,
    close,
    feedback,
    login,
    prompt,
    collect_records,
    response,
    values,
)
from tokentide.layers.silver import (
    deduplicate_and_validate,
    count_validation_outcomes,
    get_rejected_events,
    get_valid_events,
)


def get_valid_user_ids(spark, *events):
    return values(
        get_valid_events(
            deduplicate_and_validate(create_bronze_df(spark, *events).repartition(3))
        ),
        "user_id",
    )


def test_deduplication_keeps_first_by_event_type_then_source_file(spark):
    duplicates = [
        login(event_id="1", user_id="a"),
        prompt(event_id="1", user_id="b"),
        prompt(event_id="1", user_id="c"),
    ]
    assert get_valid_user_ids(spark, *duplicates) == ["b"]


def test_deduplication_is_per_date_and_treats_null_ids_as_equal(spark):
    events = [login(event_id=None, user_id=user) for user in "ab"] + [
        login(event_id=None, event_date=NEXT_DAY)
    ]
    assert get_valid_user_ids(spark, *events) == ["a", "ada"]


def test_deduplication_runs_before_validation(spark):
    assert (
        get_valid_user_ids(
            spark, login(event_id="1", device_os="dos"), login(event_id="1")
        )
        == []
    )


def test_invalid_timestamps_versions_and_ratings_are_not_rejected(spark):
    malformed_event = feedback(
        event_timestamp="unset", schema_version=None, rating_value=11, turn_count="n/a"
    )
    (row,) = collect_records(
        get_valid_events(
            deduplicate_and_validate(create_bronze_df(spark, malformed_event))
        )
    )
    assert (row["event_timestamp"], row["rating_value"], row["turn_count"]) == (
        None,
        11,
        None,
    )


def test_rejected_events_list_all_invalid_and_missing_fields(spark):
    bronze_df = create_bronze_df(
        spark,
        login(event_id="1", subscription_tier="Pro", device_type="", country_code=None),
        close(event_id="2", status="fine"),
        response(event_id="3", total_latency_ms="12ms", estimated_cost_usd=None),
        prompt(event_id="4", event_type=None, user_id=None),
        prompt(event_id="5", event_type="heartbeat", user_id=None),
    )
    rejected_df = get_rejected_events(deduplicate_and_validate(bronze_df))
    assert values(
        rejected_df, "event_id", "reject_reason", "invalid_enums", "missing_fields"
    ) == [
        ("1", "invalid_enum", "device_type,subscription_tier", "country_code"),
        ("2", "invalid_enum", "status", None),
        ("3", "missing_required", None, "estimated_cost_usd,total_latency_ms"),
        ("4", "missing_required", None, "event_type"),
        ("5", "invalid_enum", "event_type", None),
    ]


def test_every_row_has_exactly_one_validation_outcome(spark):
    bronze_df = create_bronze_df(
        spark,
        *[login(event_id="1")] * 4,
        login(device_os="dos"),
        prompt(user_id=None),
        response()
    )
    (daily_counts,) = collect_records(
        count_validation_outcomes(bronze_df, deduplicate_and_validate(bronze_df))
    )
    outcomes = ("duplicates_dropped", "enum_rejects", "required_rejects", "rows_out")
    assert [
        daily_counts["rows_in"],
        *(daily_counts[outcome] for outcome in outcomes),
    ] == [7, 3, 1, 1, 2]
    assert (
        daily_counts["logins"],
        daily_counts["responses"],
        daily_counts["prompts"],
    ) == (1, 1, 0)
