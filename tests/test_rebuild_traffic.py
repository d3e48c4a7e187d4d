"""Test that loads and rebuilds shuffle only events that must be co-located. All events are synthetic."""

import pytest

from tests.support.events import (
    DAY,
    create_bronze_df,
    create_df,
    response,
    create_silver_df,
    values,
)
from tests.support.stores import data_files
from tests.support.traffic import (
    BULK_EVENT_COUNT,
    NOISE_BYTES,
    replicate_event,
    measure_shuffle_bytes,
)
from tokentide.audits.reconcile import assert_reconciled
from tokentide.operators import sieve
from tokentide.plans.load import rebuild_days


def test_rebuild_does_not_shuffle_full_rows(spark, lake):
    earlier_duplicate_df = create_bronze_df(
        spark, response(event_id="7", user_id="bob", source_file="!.json")
    )
    events_df = replicate_event(create_bronze_df(spark, response())).unionByName(
        earlier_duplicate_df
    )

    def write_and_rebuild():
        lake.bronze.replace(events_df)
        rebuild_days(lake)
        assert_reconciled(lake)

    assert (
        0
        < measure_shuffle_bytes(spark, write_and_rebuild)
        < BULK_EVENT_COUNT * NOISE_BYTES / 2
    )
    assert lake.silver.read().count() == BULK_EVENT_COUNT
    assert values(lake.silver.read().filter("event_id = '7'"), "user_id") == ["bob"]


def test_write_avoids_small_files_when_date_spans_many_tasks(spark, lake):
    lake.silver.replace(
        replicate_event(create_silver_df(spark, response())).repartition(40)
    )
    assert len(data_files(lake.silver.day_folder(DAY))) <= 4
    assert lake.silver.read().count() == BULK_EVENT_COUNT


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_duplicate_key_filter_has_no_false_negatives_or_row_loss_at_any_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", words)
    df, other_df = (
        create_df(spark, {"key": "bigint"}, [{"key": key} for key in keys])
        for keys in ([None, None, 1, *range(500)], [2, 900, 900])
    )
    duplicate_filter = sieve.build_duplicate_key_filter(df, ["key"], other_df)
    candidates_df = duplicate_filter.caught(df)
    unique_df = duplicate_filter.passed(df)
    assert values(candidates_df.union(unique_df), "key") == values(df, "key")
    assert (
        not {None, 1, 2} & set(values(unique_df, "key")) and candidates_df.count() < 60
    )
