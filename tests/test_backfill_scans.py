"""Tests that a backfill validates Bronze once for both the comparison and the write. All events are synthetic."""

from dataclasses import replace
from datetime import timedelta

from tests.support.events import (
    DAY,
    NEXT_DAY,
    create_bronze_df,
    login,
    response,
    values,
)
from tests.support.stores import data_files
from tests.support.traffic import BULK_EVENT_COUNT, replicate_event, measure_rows_read
from tokentide.plans.amend import backfill_schema
from tokentide.plans.clean import clean
from tokentide.schema.amendments import Amendments

SCHEMA_CHANGE = Amendments({"build": "bigint"}, {"userId": "user_id"})


def test_cleaning_scans_bronze_once_for_keys_and_once_for_rows(spark, lake):
    events_df = replicate_event(create_bronze_df(spark, response()))
    hot_key_expr = "IF(int(event_id) % 5 = 0, NULL, event_id) AS event_id"
    lake.bronze.replace(events_df.selectExpr("* EXCEPT (event_id)", hot_key_expr))
    assert measure_rows_read(spark, lambda: clean(lake)) < 2.5 * BULK_EVENT_COUNT
    metrics = dict(values(lake.runs.history(), "metric", "metric_value"))
    assert (metrics["rows_in"], metrics["duplicates_dropped"]) == (
        BULK_EVENT_COUNT,
        BULK_EVENT_COUNT // 5 - 1,
    )
    assert (
        lake.silver.read().count()
        == metrics["rows_out"]
        == BULK_EVENT_COUNT - BULK_EVENT_COUNT // 5 + 1
    )


def test_backfill_scans_bronze_no_more_than_cleaning(spark, lake):
    lake.bronze.replace(
        replicate_event(create_bronze_df(spark, response(extra_fields='{"build": 7}')))
    )
    cleaning_rows_read = measure_rows_read(spark, lambda: clean(lake))
    assert (
        measure_rows_read(spark, lambda: backfill_schema(lake, SCHEMA_CHANGE))
        < cleaning_rows_read + 1.5 * BULK_EVENT_COUNT
    )
    assert lake.current().silver.read().filter("build = 7").count() == BULK_EVENT_COUNT


def test_batched_backfill_records_all_recovered_rows_and_skips_unchanged_partitions(
    spark, lake
):
    last_day = NEXT_DAY + timedelta(days=1)
    keys = [(DAY, None), (DAY, None), (last_day, "1"), (last_day, "1")]
    events = (
        login(
            event_date=day,
            event_id=event_id,
            user_id=None,
            extra_fields='{"userId": "eve"}',
        )
        for day, event_id in keys
    )
    lake.bronze.replace(create_bronze_df(spark, *events, login(event_date=NEXT_DAY)))
    clean(lake)
    files_before = data_files(lake.silver.day_folder(NEXT_DAY))

    recovered_df = backfill_schema(replace(lake, days_per_pass=2), SCHEMA_CHANGE)
    assert values(recovered_df, "event_date", "event_id") == [
        (DAY, None),
        (last_day, "1"),
    ]
    recovery_metrics_df = lake.runs.history().filter("metric = 'recovered_rows'")
    assert values(recovery_metrics_df, "event_date", "metric_value") == [
        (DAY, 1),
        (last_day, 1),
    ]
    assert values(lake.gold["user_activity"].read(), "event_date", "user_id") == [
        (DAY, "eve"),
        (last_day, "eve"),
    ]
    assert (
        data_files(lake.silver.day_folder(NEXT_DAY)) == files_before
        and lake.rejects.read().isEmpty()
    )


def test_backfill_of_empty_lake_recovers_no_rows(lake):
    assert (
        values(
            backfill_schema(lake, SCHEMA_CHANGE),
            "event_date",
            "source_file",
            "event_id",
        )
        == []
    )
