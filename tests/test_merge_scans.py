"""A merge scans Silver's keys once to classify rows and once to append them. All events are synthetic."""

import pytest

from tests.support.events import (
    DAY,
    create_bronze_df,
    response,
    create_silver_df,
    values,
)
from tests.support.traffic import BULK_EVENT_COUNT, replicate_event, measure_rows_read
from tokentide.plans import merge


def test_merge_scans_silver_twice_and_recovers_rows_from_interrupted_merge(
    spark, lake, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    lake.silver.replace(
        replicate_event(create_silver_df(spark, response())).unionByName(
            create_silver_df(spark, response(event_id=None))
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "admit_additions", raise_interrupted)
        earlier_events = (
            response(event_id=event_id, user_id="bob")
            for event_id in (None, "1", "left")
        )
        merge.merge_delivery(lake, create_bronze_df(spark, *earlier_events))

    delivery_df = create_bronze_df(
        spark,
        *(
            response(event_id=event_id, user_id="bob")
            for event_id in ("2", "new", "new", "")
        )
    )
    assert (
        measure_rows_read(spark, lambda: merge.merge_delivery(lake, delivery_df))
        < 2.5 * BULK_EVENT_COUNT
    )
    assert values(lake.silver.read().filter("user_id = 'bob'"), "event_id") == [
        "",
        "left",
        "new",
    ]
    assert lake.silver.read().count() == BULK_EVENT_COUNT + 4


def test_append_missing_scans_table_once_when_all_rows_are_new(spark, lake):
    lake.silver.replace(replicate_event(create_silver_df(spark, response())))
    new_df = create_silver_df(spark, response(event_id="new"), response(event_id=None))
    assert (
        measure_rows_read(
            spark, lambda: lake.silver.append_missing(new_df, ["event_id"], [DAY])
        )
        < 1.5 * BULK_EVENT_COUNT
    )
    lake.silver.append_missing(new_df, ["event_id"], [DAY])
    assert lake.silver.read().count() == BULK_EVENT_COUNT + 2
