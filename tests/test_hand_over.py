"""Tests for publishing Gold for single-node use, importing a legacy store, and billing."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.events import (
    DAY,
    NEXT_DAY,
    NOON,
    create_df,
    response,
    create_silver_df,
    values,
)
from tests.support.stores import data_files
from tokentide.plans.aggregate import write_gold
from tokentide.plans.ledger import Ledger, book_usage, validate_rate_periods
from tokentide.plans.publish import publish_gold
from tokentide.plans.removal import remove_users
from tokentide.plans.take_over import import_store
from tokentide.schema.tables import GOLD_SCHEMAS, RATE_HISTORY_SCHEMA, USERS_SCHEMA

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


def write_legacy_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def create_rates_df(spark, *periods):
    """Build a rate history from (start, end, rate) tuples.

    Start and end are seconds after noon. The rate applies to both input and output tokens.
    """
    rows = [
        {
            "model_name": "small",
            "valid_from": NOON + timedelta(seconds=start),
            "valid_to": None if end is None else NOON + timedelta(seconds=end),
            **dict.fromkeys(["input_usd_per_1k", "output_usd_per_1k"], rate),
        }
        for start, end, rate in periods
    ]
    return create_df(spark, RATE_HISTORY_SCHEMA, rows)


def test_publish_overwrites_each_table_with_one_sorted_parquet_file(
    spark, lake, tmp_path
):
    publish_dir = tmp_path / "published"
    for costs in ({"old": 1.0}, {"b": 0.5, "unknown": None, "a": 0.5, "dear": 2.0}):
        events = (
            response(user_id=user_id, estimated_cost_usd=cost)
            for user_id, cost in costs.items()
        )
        lake.silver.replace(create_silver_df(spark, *events))
        write_gold(lake, [DAY])
        assert publish_gold(lake, str(publish_dir)) == [DAY]

    assert sorted(publish_dir.rglob("*")) == sorted(
        [
            publish_dir / str(DAY),
            *(publish_dir / f"{DAY}/{name}.parquet" for name in GOLD_SCHEMAS),
        ]
    )
    users_table = pq.read_table(publish_dir / f"{DAY}/user_activity.parquet")
    assert users_table["user_id"].to_pylist() == ["dear", "a", "b", "unknown"]
    assert users_table["event_date"].unique().to_pylist() == [str(DAY)]
    empty_table = pq.read_table(publish_dir / f"{DAY}/feedback_summary.parquet")
    assert (empty_table.num_rows, empty_table.column_names) == (
        0,
        list(GOLD_SCHEMAS["feedback_summary"]),
    )


def test_legacy_store_is_imported_with_declared_types(spark, lake, tmp_path):
    silver_dir = tmp_path / "old silver"
    gold_dir = tmp_path / "old gold"
    timestamps = ["2026-03-10T14:00:00.000001+02:00"] * 2
    write_legacy_file(
        silver_dir / f"{DAY}/events.parquet",
        user_id=["ada"] * 2,
        event_timestamp=timestamps,
        turn_count=pa.nulls(2),
    )
    write_legacy_file(silver_dir / f".{NEXT_DAY}/events.parquet", user_id=["hidden"])
    counts = {
        "login_count": pa.array([3, 1], pa.uint32()),
        "session_count": pa.array([2**40, 1], pa.uint64()),
    }
    write_legacy_file(
        gold_dir / f"{NEXT_DAY}/user_activity.parquet",
        user_id=["bob", "gone"],
        **counts,
    )
    write_legacy_file(
        gold_dir / f"{DAY}/conversation_stats.parquet", max_turns=pa.nulls(0)
    )
    legacy_files = data_files(tmp_path)

    summary_df = import_store(lake, str(silver_dir), str(gold_dir)).filter(
        "row_count > 0 OR origin = 'imported'"
    )
    assert values(
        summary_df, "event_date", "table_name", "origin", "row_count", "last_event_at"
    ) == [
        (DAY, "conversation_stats", "imported", 0, None),
        (DAY, "events", "imported", 2, NOON + timedelta(microseconds=1)),
        (DAY, "user_activity", "built", 1, None),
        (NEXT_DAY, "user_activity", "imported", 2, None),
    ]
    remove_users(lake, create_df(spark, USERS_SCHEMA, [{"user_id": "gone"}]))
    import_store(lake, str(silver_dir), str(gold_dir))
    user_rows = values(
        lake.gold["user_activity"].read(), "user_id", "login_count", "session_count"
    )
    assert user_rows == [("ada", None, None), ("bob", 3, 2**40)]
    assert (
        lake.silver.read().count() == 2
        and data_files(gold_dir) + data_files(silver_dir) == legacy_files
    )


def test_response_is_billed_once_at_event_time_rate_in_arrival_month(
    spark, lake, tmp_path
):
    duplicated_event = response(event_id="twice", at=10)
    events = [
        response(event_id="too early", at=-1),
        response(event_id="half", prompt_token_count=1, response_token_count=0),
        response(event_id="late", at=9, event_date=APRIL),
        response(event_id="uncounted", response_token_count=None),
        *(duplicated_event, duplicated_event | {"event_date": APRIL}),
    ]
    lake.silver.replace(create_silver_df(spark, *events))
    rates_df = create_rates_df(spark, (0, 10, 0.0005), (10, None, 2.0))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    book_usage(lake.silver, rates_df, ledger.path)
    book_usage(lake.silver, rates_df, ledger.path, APRIL + timedelta(days=5))

    expected_charges = {
        "half": Decimal("0.000001"),
        "late": Decimal("0.00004"),
        "twice": Decimal("0.16"),
    }
    unpriced = dict.fromkeys(["too early", "uncounted"])
    assert (
        dict(values(ledger.charges.read(), "event_id", "charged_usd"))
        == expected_charges | unpriced
    )
    columns = (
        "booked_month",
        "usage_month",
        "requests",
        "unpriced_requests",
        "charged_usd",
        "reported_usd",
    )
    assert values(ledger.statements.read(), *columns) == [
        (MARCH, MARCH, 4, 2, Decimal("0.160001"), 1.0),
        (APRIL, MARCH, 1, 0, Decimal("0.00004"), 0.25),
    ]


@pytest.mark.parametrize(
    "periods", [[(0, 11), (10, 20)], [(0, None), (10, 20)], [(0, 5), (0, 5)], [(5, 5)]]
)
def test_overlapping_or_empty_rate_periods_are_rejected(spark, periods):
    with pytest.raises(ValueError, match="'small'"):
        validate_rate_periods(
            create_rates_df(spark, *((start, end, 1.0) for start, end in periods))
        )
