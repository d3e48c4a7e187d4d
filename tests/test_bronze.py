"""Tests for Bronze ingestion: validation, quarantine and repair. All malformed files are synthetic."""

import json
import random

from tests.support.events import (
    DAY,
    to_event_json,
    create_landing_df,
    create_df,
    login,
    collect_records,
    response,
    values,
)
from tokentide.layers.bronze import repair_files, screen_files, screen_mixed_versions
from tokentide.schema.events import ENVELOPE_KEYS
from tokentide.schema.tables import QUARANTINE_SCHEMA

EVENT = to_event_json(login())


def omit_fields(fields, *names):
    return {name: value for name, value in fields.items() if name not in names}


def get_quarantine_reasons(spark, contents, validate_fn=screen_files):
    landing_df = create_landing_df(
        spark, {f"{i}.json": content for i, content in enumerate(contents)}
    )
    return dict(values(validate_fn(landing_df), "file_content", "quarantine_reason"))


def test_accepts_only_a_single_complete_json_object(spark):
    valid = [
        EVENT,
        f" \n{EVENT}\r\n\t",
        json.dumps(json.loads(EVENT), indent=2),
        to_event_json(login(event_id=None)),
    ]
    with_trailing_data = [
        EVENT + suffix for suffix in ("x", "}", "]", ",", ",1", ',"x"]', EVENT, "\0")
    ]
    malformed = [
        "",
        " ",
        EVENT[:-1],
        EVENT[:-1] + ",}",
        EVENT.replace('"', "'"),
        '{"a":"\n"}',
        "\ufeff{}",
        *with_trailing_data,
    ]
    non_objects = [f"[{EVENT}]", json.dumps(EVENT), "17", "true", "null"]
    assert get_quarantine_reasons(spark, valid + malformed + non_objects) == {
        **dict.fromkeys(valid),
        **dict.fromkeys(malformed, "malformed_json"),
        **dict.fromkeys(non_objects, "not_an_object"),
    }


def test_validation_matches_strict_json_parser_on_fuzzed_files(spark):
    rng = random.Random(8)
    valid_json = to_event_json(
        response(model_name="é\n\\", nested={"list": [1.5e-7, True, None]})
    )
    expected = {}
    for _ in range(4_000):
        offset = rng.randrange(len(valid_json) + 1)
        fuzzed_json = (
            valid_json[:offset]
            + rng.choice(["", *"{}[]\"',:\\/ \t\n\x0c0.e+-"])
            + valid_json[offset + rng.randrange(3) :]
        )
        try:
            expected[fuzzed_json] = (
                None
                if set(ENVELOPE_KEYS) <= set(json.loads(fuzzed_json))
                else "missing_keys"
            )
        except json.JSONDecodeError:
            expected[fuzzed_json] = "malformed_json"
    assert get_quarantine_reasons(spark, expected) == expected


def test_envelope_keys_must_be_top_level_and_match_case(spark):
    files = {
        "empty.json": "{}",
        "nested.json": to_event_json(
            {**omit_fields(login(), "event_id"), "inner": {"event_id": "1"}}
        ),
        "upper.json": to_event_json(
            {
                **omit_fields(login(), "schema_version", "event_type"),
                "EVENT_TYPE": "feedback",
            }
        ),
    }
    assert values(
        screen_files(create_landing_df(spark, files)), "source_file", "missing_keys"
    ) == [
        ("empty.json", "event_id,event_timestamp,event_type,schema_version"),
        ("nested.json", "event_id"),
        ("upper.json", "event_type,schema_version"),
    ]


def test_stores_values_as_strings_and_preserves_unknown_fields(spark):
    extra_fields = {
        "trace": {"spans": [1, "two"]},
        "note": "x" * 70_000,
        "User_Id": None,
    }
    payload = response(
        model_name=' "é"\n',
        turn_count=12.0,
        queue_wait_ms=10**30,
        status=[True],
        event_date="1999-01-01",
    )
    (row,) = collect_records(
        screen_files(
            create_landing_df(spark, {"a.json": to_event_json(payload | extra_fields)})
        )
    )
    assert (row["model_name"], row["turn_count"], row["status"]) == (
        ' "é"\n',
        "12.0",
        "[true]",
    )
    assert (row["queue_wait_ms"], row["error_code"], row["user_id"]) == (
        str(10**30),
        None,
        "ada",
    )
    assert (row["event_date"], row["payload_event_date"]) == (DAY, "1999-01-01")
    assert json.loads(row["extra_fields"]) == extra_fields


def test_files_are_routed_by_major_version(spark):
    v1_event = {
        **omit_fields(login(schema_version="1.1"), "event_timestamp"),
        "timestamp": None,
    }
    unknown_versions = [
        to_event_json(login(schema_version=version))
        for version in ("3.0", "2", "20.1", "v2.0", 2.1, None)
    ]
    wrong_timestamp_key = [
        to_event_json(login(schema_version="1.0")),
        to_event_json({**v1_event, "schema_version": "2.0"}),
    ]
    expected = {
        EVENT: None,
        to_event_json(v1_event): None,
        "[]": "unreadable",
        EVENT[:-1]: "unreadable",
        **dict.fromkeys(["{}", *unknown_versions], "UNKNOWN_SCHEMA_VERSION"),
        **dict.fromkeys(wrong_timestamp_key, "missing_keys"),
    }
    assert get_quarantine_reasons(spark, expected, screen_mixed_versions) == expected


def test_renamed_fields_are_resolved_by_schema_version(spark):
    mixed_version_event = response(
        model_id="old", timestamp="then", prompt_length_tokens=None, input_tokens=7
    )
    files = {
        "1.json": to_event_json(mixed_version_event | {"schema_version": "1.0"}),
        "2.json": to_event_json(mixed_version_event),
    }
    validated_df = screen_mixed_versions(create_landing_df(spark, files))
    assert values(
        validated_df, "schema_version", "model_name", "prompt_token_count"
    ) == [
        ("1.0", "old", "7"),
        ("2.0", "small", "20"),
    ]


def test_applies_least_invasive_repair(spark):
    expected_repairs = {
        EVENT: "none",
        EVENT[:-1]: "closed",
        EVENT + "\n--cut--\n": "trimmed",
        EVENT + "}": None,
        "": None,
    }
    quarantine_rows = [
        {
            "event_date": DAY,
            "original_filename": f"{i}.tmp",
            "original_content": content,
        }
        for i, content in enumerate(expected_repairs)
    ]
    assert (
        dict(
            values(
                repair_files(create_df(spark, QUARANTINE_SCHEMA, quarantine_rows)),
                "original_content",
                "repair",
            )
        )
        == expected_repairs
    )
