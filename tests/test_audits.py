"""Tests for audits and legacy v1 jobs, using synthetic rows with targeted data quality issues."""

from datetime import timedelta

from tests.support.events import (
    DAY,
    NOON,
    to_event_json,
    create_bronze_df,
    feedback,
    create_landing_df,
    create_df,
    login,
    prompt,
    start,
    values,
)
from tokentide.analytics.conversations import resumed_conversations
from tokentide.audits.producers import contract_check, schema_drift
from tokentide.layers.legacy import upgrade_events
from tokentide.schema.legacy import LEGACY_EVENTS_SCHEMA
from tokentide.schema.tables import MODEL_PRICES_SCHEMA


def create_legacy_df(spark, *rows):
    return create_df(
        spark, LEGACY_EVENTS_SCHEMA, [{"event_date": DAY, **row} for row in rows]
    )


def test_contract_rules_apply_only_to_declared_fields_of_known_event_types(spark):
    bronze_df = create_bronze_df(
        spark,
        login(status="not a login's field", turn_count="nor this"),
        login(event_type="heartbeat", event_id=None),
        prompt(event_id="", user_id=None, prompt_char_count="", prompt_category="Math"),
        feedback(
            event_id="ABCDEF00-0000-0000-0000-000000000000",
            rating_value=6,
            event_timestamp="today",
        ),
    )
    assert values(
        contract_check(bronze_df), "event_type", "field_name", "rule_name"
    ) == [
        ("feedback", "event_timestamp", "bad_format"),
        ("feedback", "rating_value", "out_of_range"),
        ("heartbeat", "event_type", "unknown_type"),
        ("prompt_submitted", "event_id", "bad_uuid"),
        ("prompt_submitted", "prompt_category", "bad_enum"),
        ("prompt_submitted", "prompt_char_count", "bad_format"),
        ("prompt_submitted", "user_id", "missing"),
    ]


def test_schema_drift_distinguishes_null_from_missing_and_numbers_from_strings(spark):
    renamed_field_event = start(schema_version=None, userId=None)
    del renamed_field_event["user_id"]
    wrong_type_event = prompt(
        schema_version=2.0, prompt_char_count="80", prompt_token_count=2.5e30
    )
    drift_df = schema_drift(
        create_landing_df(
            spark,
            {
                "a.json": to_event_json(renamed_field_event),
                "b.json": to_event_json(wrong_type_event),
            },
        )
    )
    assert values(drift_df, "schema_version", "field_name", "issue") == [
        (None, "userId", "unexpected"),
        (None, "user_id", "absent"),
        ("2.0", "prompt_char_count", "wrong_type"),
        ("2.0", "schema_version", "wrong_type"),
    ]


def test_upgraded_prompts_use_min_response_category(spark):
    response_fields = {
        "event_type": "model_response",
        "prompt_event_id": "p1",
        "model_id": "m",
        "input_tokens": 500,
    }
    legacy_df = create_legacy_df(
        spark,
        *[{"event_id": "p1", "event_type": "prompt_submitted", "country_code": "NZ"}]
        * 2,
        {"event_id": "p2", "event_type": "prompt_submitted"},
        {
            "event_id": "r1",
            **response_fields,
            "prompt_category": "math",
            "output_tokens": 1_000,
        },
        {"event_id": "r2", **response_fields, "prompt_category": "coding"},
        {"event_id": "untyped", "prompt_category": "math"},
    )
    prices_df = create_df(
        spark,
        MODEL_PRICES_SCHEMA,
        [{"model_name": "m", "input_usd_per_1k": 0.1, "output_usd_per_1k": 0.2}],
    )
    columns = ("event_id", "prompt_category", "estimated_cost_usd", "country_code")
    assert values(upgrade_events(legacy_df, prices_df), *columns) == [
        ("p1", "coding", None, None),
        ("p2", "unknown", None, None),
        ("r1", None, 0.25, None),
        ("r2", None, None, None),
        ("untyped", None, None, None),
    ]


def test_idle_time_is_measured_from_last_strictly_earlier_event(spark):
    resume_event = {
        "event_type": "conversation_started",
        "is_continuation": True,
        "conversation_id": "c",
        "ts": NOON,
    }
    prior_events = [
        {"conversation_id": "c", "ts": NOON - timedelta(seconds=seconds)}
        for seconds in (0, 1.5, 60)
    ]
    legacy_df = create_legacy_df(
        spark,
        resume_event,
        resume_event,
        resume_event | {"ts": None},
        resume_event | {"is_continuation": None},
        *prior_events,
    )
    metric_columns = ("starts", "resumed_starts", "idle_count", "avg_idle_seconds")
    assert values(resumed_conversations(legacy_df), *metric_columns) == [(3, 2, 1, 1.5)]
