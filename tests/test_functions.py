"""Tests for exact arithmetic, strict type parsing and UTC time functions."""

from datetime import UTC, date, datetime

import pytest

from tests.support.events import create_df, collect_records
from tokentide.functions import exact, utc
from tokentide.functions.sql import literal, concat_matching_names, is_in
from tokentide.functions.text_forms import parse_as_type


def evaluate_expression(spark, expression):
    return collect_records(spark.range(1).selectExpr(f"{expression} AS value"))[0][
        "value"
    ]


def convert_texts(spark, data_type, texts):
    df = create_df(spark, {"text": "string"}, [{"text": text} for text in texts])
    return {
        row["text"]: row["value"]
        for row in collect_records(
            df.selectExpr("text", f"{parse_as_type('text', data_type)} AS value")
        )
    }


@pytest.mark.parametrize(
    ("numerator", "denominator", "places", "expected"),
    [
        (201, 200, 2, 1.01),
        (-201, 200, 2, -1.01),
        (5, 2, 0, 3.0),
        (49_999_999_999, 10**12, 1, 0.0),
        (10**18 - 1, 1, 1, 1e18),
        (1, 0, 2, None),
    ],
)
def test_ratio_is_exact_and_rounds_half_away_from_zero(
    spark, numerator, denominator, places, expected
):
    assert (
        evaluate_expression(
            spark, exact.rounded_ratio(str(numerator), str(denominator), places)
        )
        == expected
    )


def test_usd_micros_conversions_are_exact(spark):
    micros_sql = f"array({', '.join(exact.usd_to_micros(f'{usd}D') for usd in (0.000001, 1.005, -8.2, 1e300))})"
    assert evaluate_expression(spark, micros_sql) == [1, 1_005_000, -8_200_000, 1e306]
    assert evaluate_expression(spark, exact.rounded_dollars("1000050", 4)) == 1.0001


def test_sum_of_large_values_does_not_overflow(spark):
    durations_ms = [10**18 - 1] * 20 + [-7, None]
    df = create_df(spark, {"ms": "bigint"}, [{"ms": ms} for ms in durations_ms])
    assert (
        df.selectExpr(exact.overflow_safe_sum("ms")).first()[0] == 20 * (10**18 - 1) - 7
    )


def test_bigint_parsing_accepts_only_plain_integers(spark):
    valid = {"0": 0, "-12": -12, "007": 7, "9" * 18: 10**18 - 1}
    invalid = ["", " 1", "1\n", "+1", "1.0", "1e3", "1,000", "9" * 19, "٣", None]
    assert convert_texts(spark, "bigint", [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_double_parsing_accepts_only_finite_json_numbers(spark):
    valid = {"0": 0.0, "-0.5": -0.5, "6e-05": 0.00006, "1.2E+3": 1200.0}
    invalid = ["", ".5", "5.", "01", "1e999", "NaN", "Infinity", "1d", "0x10", "1 "]
    assert convert_texts(spark, "double", [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_timestamp_parsing_rejects_invalid_values_and_defaults_to_utc(spark):
    noon = datetime(2026, 3, 10, 12, tzinfo=UTC)
    valid = {
        "2026-03-10T12:00:00": noon,
        "2026-03-10T12:00:00Z": noon,
        "2026-03-10T17:30:00+05:30": noon,
        "2026-03-11T11:59:00+23:59": noon,
        "2026-03-10T11:30:00-00:30": noon,
        "2026-03-10T04:00:00.000001-08:00": noon.replace(microsecond=1),
        "2026-03-10T12:00:00.5": noon.replace(microsecond=500_000),
    }
    invalid = [
        "2026-02-30T12:00:00Z",
        "2026-03-10T24:00:00Z",
        "2026-03-10T12:00:60Z",
        "2026-03-10T12:00:00+05:60",
        "2026-03-10 12:00:00",
        "2026-03-10",
        "2026-03-10T12:00:00.1234567Z",
        "now",
    ]
    assert convert_texts(
        spark, "timestamp", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2026, 3, 8, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 28, 23, 30, 0, 120_000, UTC),
    ],
)
def test_time_functions_use_utc(spark, moment):
    time_functions = (
        utc.day_of,
        utc.hour_of_day,
        utc.day_of_week,
        utc.hour_start,
        utc.iso_text,
    )
    *parts, iso_text = evaluate_expression(
        spark, f"struct({', '.join(func(literal(moment)) for func in time_functions)})"
    ).values()
    assert parts == [
        moment.date(),
        23,
        0,
        moment.replace(minute=0, second=0, microsecond=0),
    ]
    assert iso_text.endswith("Z") and datetime.fromisoformat(iso_text) == moment


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "two\nlines",
        "",
        1e-7,
        -3,
        date(2026, 1, 2),
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate_expression(spark, literal(value)) == value


def test_concat_matching_names_and_empty_in_list(spark):
    assert (
        evaluate_expression(
            spark, concat_matching_names({"b": "true", "c": "NULL", "a": "true"})
        )
        == "a,b"
    )
    assert evaluate_expression(spark, concat_matching_names({"a": "false"})) is None
    assert evaluate_expression(spark, is_in("'x'", [])) is False
