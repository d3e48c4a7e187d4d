"""Streaming tests for out-of-order data, crashes and restarts. Malformed files are synthetic."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.events import (
    DAY,
    NEXT_DAY,
    NOON,
    as_bronze,
    to_event_json,
    close,
    feedback,
    create_df,
    write_landing_files,
    make_landing_row,
    login,
    prompt,
    response,
    start,
    values,
    write_parquet,
)
from tokentide.reports.loads import file_destinations
from tokentide.schema.tables import BRONZE_SCHEMA, LANDING_SCHEMA, SILVER_SCHEMA
from tokentide.sources.day_table import DayTable
from tokentide.sources.extracts import open_extract, read_extract
from tokentide.streaming import activity, bursts, loads, monitoring, queries
from tokentide.streaming.arrivals import LandedFileLog
from tokentide.streaming.backfill import backfill
from tokentide.streaming.launch import StreamConfig, start_stream, read_parquet_stream
from tokentide.streaming.upsert_table import UpsertTable

SECONDS_PER_DAY = 86_400


class StreamHarness:
    """Feeds rows to a streaming job, restarting it from its checkpoint for each input batch."""

    def __init__(self, spark, base_dir, layout, job, target, **options):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.layout = layout
        self.progress = StreamConfig(str(base_dir / "checkpoint"))
        self.start = lambda stream_df: job(stream_df, target, self.progress, **options)
        self.numbers = count()

    def deliver(self, *rows):
        if rows:
            write_parquet(
                self.inbox / f"{next(self.numbers)}.parquet", self.layout, rows
            )
        query = self.start(
            read_parquet_stream(self.spark, str(self.inbox), self.layout)
        )
        query.awaitTermination()
        return query

    def deliver_and_crash(self, monkeypatch, sink_class, method_name, *rows):
        """Fail the job after it writes a batch but before it commits the checkpoint."""
        original_write = getattr(sink_class, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(sink_class, method_name, write_then_fail)
            self.deliver(*rows)


def get_state_row_counts(query):
    return [
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ]


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture(autouse=True)
def repeatable_ids(monkeypatch):
    """Reset the ID counter. IDs determine which rows share a state entry, so they must not depend on test order."""
    monkeypatch.setattr("tests.support.events._serials", count(1))


def test_ingestion_is_exactly_once_after_crash(spark, lake, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, LANDING_SCHEMA, loads.start_ingest, lake)
    harness.deliver(
        make_landing_row("a.json", to_event_json(login())),
        make_landing_row("a.tmp", ""),
    )
    harness.deliver_and_crash(
        monkeypatch,
        DayTable,
        "append",
        make_landing_row("b.json", to_event_json(login())),
        make_landing_row("c.json", ""),
    )
    harness.deliver(make_landing_row("d.json", to_event_json(login())))
    assert values(file_destinations(lake), "source_file", "destination") == [
        ("a.json", "bronze"),
        ("b.json", "bronze"),
        ("c.json", "quarantine"),
        ("d.json", "bronze"),
    ]


def test_running_stream_ingests_new_files(lake, tmp_path):
    write_landing_files(lake.landing.path, DAY, {"a.json": to_event_json(login())})
    write_landing_files(
        lake.landing.path,
        f".{NEXT_DAY}",
        {
            "a.json": "",
            "_b.json": to_event_json(login()),
            ".c.json": to_event_json(prompt()),
        },
    )
    file_log = LandedFileLog(lake.landing, str(tmp_path / "arrivals"))
    query = loads.start_ingest(
        file_log.stream(),
        lake,
        StreamConfig(str(tmp_path / "checkpoint"), every="1 second"),
    )
    try:
        query.processAllAvailable()
        assert values(file_destinations(lake), "source_file") == ["a.json"]
        Path(lake.landing.path, f".{NEXT_DAY}").rename(
            Path(lake.landing.path, str(NEXT_DAY))
        )
        file_log.watch(StreamConfig(str(tmp_path / "watch"))).awaitTermination()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(file_destinations(lake), "destination") == ["bronze"] * 3 + [
        "quarantine"
    ]


def test_backfill_emits_bounded_batches_in_date_order(spark, samples, tmp_path):
    history = open_extract(spark, str(samples / "sf0.01"), "silver_events")
    batch_stats = []

    def record_batch_stats(batch_df, _batch_id):
        batch_stats.append(
            batch_df.selectExpr(
                "min(event_date)", "max(event_date)", "count(*)"
            ).first()
        )

    def start_query(stream_df):
        return start_stream(
            spark,
            stream_df.writeStream.foreachBatch(record_batch_stats),
            StreamConfig(str(tmp_path / "checkpoint")),
        )

    backfill(
        history,
        str(tmp_path / "inbox"),
        start_query,
        batch_bytes=Path(history.path).stat().st_size // 5,
    )
    min_dates, max_dates, row_counts = zip(*batch_stats)
    assert all(
        max_date <= next_min_date
        for max_date, next_min_date in zip(max_dates, min_dates[1:])
    )
    assert (
        sum(row_counts) == history.read().count()
        and max(row_counts) < sum(row_counts) / 4
    )


def test_late_duplicate_that_sorts_first_replaces_stored_event(spark, lake, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, BRONZE_SCHEMA, loads.start_gold_refresh, lake
    )
    gold_table = lake.gold["model_perf"]
    harness.deliver(
        as_bronze(response(event_id="1", source_file="b.json")),
        as_bronze(response(event_date=NEXT_DAY)),
    )
    next_day_files = gold_table.read([NEXT_DAY]).inputFiles()
    harness.deliver(
        as_bronze(response(event_id="1", source_file="a.json", status="odd"))
    )
    assert values(gold_table.read(), "event_date") == [NEXT_DAY]
    assert gold_table.read([NEXT_DAY]).inputFiles() == next_day_files


def test_dedup_state_expires_after_four_days(spark, tmp_path):
    def make_duplicate(day_offset):
        return as_bronze(
            login(
                event_id=None,
                event_timestamp="unset",
                event_date=DAY + timedelta(days=day_offset),
            )
        )

    path = str(tmp_path / "table")
    harness = StreamHarness(spark, tmp_path, BRONZE_SCHEMA, loads.start_dedup, path)
    harness.deliver(
        make_duplicate(0), make_duplicate(0), make_duplicate(1), make_duplicate(5)
    )
    query = harness.deliver(
        make_duplicate(1), make_duplicate(5), make_duplicate(1) | {"event_id": "new"}
    )
    assert spark.read.parquet(path).count() == 4
    assert min(get_state_row_counts(query)) == 3


def test_dedup_keeps_one_input_row_per_key(spark, samples):
    data_dir = str(samples / "sf0.01")
    deduped_df = queries.stream_dedup(spark, data_dir)
    output_rows = values(deduped_df, *deduped_df.columns)
    input_rows = set(
        values(read_extract(spark, data_dir, "bronze_events"), *deduped_df.columns)
    )
    assert set(output_rows) <= input_rows
    assert (
        len(output_rows)
        == len({row[:2] for row in output_rows})
        == len({row[:2] for row in input_rows})
    )


def test_model_health_accepts_late_rows_and_evicts_expired_windows(spark, tmp_path):
    table = monitoring.model_health_table(spark, str(tmp_path / "table"))
    harness = StreamHarness(
        spark, tmp_path, SILVER_SCHEMA, monitoring.start_model_health, table
    )
    three_days_later = DAY + timedelta(days=3)
    harness.deliver(
        response(at=-0.5 * SECONDS_PER_DAY, status="error"),
        response(at=3.5 * SECONDS_PER_DAY - 1),
    )
    harness.deliver(
        response(
            at=-0.5 * SECONDS_PER_DAY, status="timeout", event_date=three_days_later
        ),
        response(at=9 * SECONDS_PER_DAY),
    )
    assert get_state_row_counts(harness.deliver(response(at=9 * SECONDS_PER_DAY))) == [
        4
    ]
    assert values(table.read().filter("alert"), "failures") == [2] * 4
    assert table.read().count() == 12


@pytest.mark.parametrize("spread", [1, 8])
def test_feedback_join_matches_feedback_arriving_before_response(
    spark, tmp_path, spread
):
    path = str(tmp_path / "table")
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        monitoring.start_feedback_join,
        path,
        spread=spread,
    )
    harness.deliver(
        *(
            feedback(at=at, response_id="r")
            for at in (-1, 0, 1.9, SECONDS_PER_DAY, SECONDS_PER_DAY + 0.001)
        )
    )
    harness.deliver(
        response(event_id="r", event_date=NEXT_DAY),
        response(at=9 * SECONDS_PER_DAY),
        feedback(at=9 * SECONDS_PER_DAY),
    )
    assert get_state_row_counts(harness.deliver(response(at=9 * SECONDS_PER_DAY))) == [
        1 + 2 * spread
    ]
    assert values(spark.read.parquet(path), "delay_seconds") == [0, 1, SECONDS_PER_DAY]


def test_feedback_join_distributes_newly_skewed_key_across_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 6)
    path = str(tmp_path / "table")
    harness = StreamHarness(
        spark, tmp_path, SILVER_SCHEMA, monitoring.start_feedback_join, path
    )
    harness.deliver(response(event_id="r"))
    harness.deliver(*(feedback(response_id="r") for _ in range(800)))
    rows_per_task = values(
        spark.read.parquet(path).groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(rows_per_task) == 800 and max(rows_per_task) < 450


def test_bucketing_reduces_state_writes_without_losing_responses(spark, tmp_path):
    path = str(tmp_path / "table")
    response_ids = [f"r{i}" for i in range(3_000)]
    harness = StreamHarness(
        spark, tmp_path, SILVER_SCHEMA, monitoring.start_feedback_join, path
    )
    query = harness.deliver(
        *(response(event_id=response_id) for response_id in response_ids)
    )
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] < len(response_ids)
    harness.deliver(
        *(feedback(at=60, response_id=response_id) for response_id in response_ids)
    )
    assert values(spark.read.parquet(path), "response_id") == sorted(response_ids)


def test_rows_in_same_bucket_keep_independent_values_and_expiry(spark, tmp_path):
    path = str(tmp_path / "table")
    max_bigint = 2**63 - 1
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        monitoring.start_feedback_join,
        path,
        spread=1,
        buckets=1,
    )
    edge_case = response(
        at=5 * SECONDS_PER_DAY,
        event_id="é",
        model_name='"\n',
        total_latency_ms=max_bigint,
    )
    next_day_duplicate = edge_case | {
        "event_date": edge_case["event_date"] + timedelta(days=1),
        "model_name": None,
        "total_latency_ms": None,
    }
    harness.deliver(
        response(event_id=None),
        feedback(response_id=None),
        response(),
        edge_case,
        next_day_duplicate,
        response(at=9 * SECONDS_PER_DAY),
    )
    harness.deliver(feedback(at=9 * SECONDS_PER_DAY))
    harness.deliver(
        feedback(
            at=6 * SECONDS_PER_DAY,
            response_id="é",
            event_id=None,
            event_date=DAY + timedelta(days=9),
        )
    )
    joined_rows = values(
        spark.read.parquet(path),
        "feedback_id",
        "model_name",
        "total_latency_ms",
        "delay_seconds",
    )
    assert joined_rows == [
        (None, None, None, SECONDS_PER_DAY),
        (None, '"\n', max_bigint, SECONDS_PER_DAY),
    ]


def test_user_totals_handle_batch_replay_and_out_of_order_login(
    spark, tmp_path, monkeypatch
):
    table = activity.user_totals_table(spark, str(tmp_path / "table"))
    harness = StreamHarness(
        spark, tmp_path, SILVER_SCHEMA, activity.start_user_totals, table
    )
    harness.deliver(
        login(at=9 * SECONDS_PER_DAY, subscription_tier="pro"),
        response(),
        response(user_id="bob"),
    )
    harness.deliver_and_crash(
        monkeypatch, UpsertTable, "upsert", login(subscription_tier="free"), response()
    )
    harness.deliver()
    totals = values(
        table.read(), "user_id", "event_count", "cost_usd", "subscription_tier"
    )
    assert totals == [("ada", 4, 0.5, "pro"), ("bob", 1, 0.25, None)]


def test_late_close_ends_conversation_and_new_start_reopens_it(spark, tmp_path):
    table = activity.conversations_table(spark, str(tmp_path / "table"))
    harness = StreamHarness(
        spark, tmp_path, SILVER_SCHEMA, activity.start_conversations, table
    )
    harness.deliver(
        start(),
        prompt(),
        prompt(at=SECONDS_PER_DAY + 1, conversation_id="never started"),
    )
    assert values(
        activity.open_conversations(table), "conversation_id", "abandoned"
    ) == [("c1", True)]
    harness.deliver(close())
    assert activity.open_conversations(table).isEmpty()
    harness.deliver(start(at=1))
    assert values(activity.open_conversations(table), "prompts", "abandoned") == [
        (1, False)
    ]


def test_late_event_merges_bursts_and_expired_bursts_are_closed(
    spark, tmp_path, monkeypatch
):
    table = bursts.BurstTable(spark, str(tmp_path / "table"))
    harness = StreamHarness(
        spark, tmp_path, SILVER_SCHEMA, bursts.start_activity_bursts, table
    )
    harness.deliver(prompt(), prompt(at=3_600), prompt(at=5_400.000001))
    harness.deliver_and_crash(
        monkeypatch,
        bursts.BurstTable,
        "absorb",
        response(at=1_800, event_date=NEXT_DAY),
    )
    harness.deliver(login(at=60, event_date=NEXT_DAY), login(at=9 * SECONDS_PER_DAY))
    burst_rows = values(
        table.read(), "started_at", "event_count", "prompts", "cost_usd", "is_open"
    )
    assert [
        ((started_at - NOON).total_seconds(), *rest) for started_at, *rest in burst_rows
    ] == [
        (0, 4, 2, 0.25, False),
        (5_400.000001, 1, 1, 0.0, False),
        (9 * SECONDS_PER_DAY, 1, 0, 0.0, True),
    ]


def test_upsert_table_preserves_existing_keys_when_reusing_directories(spark, tmp_path):
    schema = {"key": "bigint", "value": "bigint"}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    expected = {}
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6, 7):
        updates = {batch_id: batch_id, -1: batch_id}
        table.upsert(
            create_df(
                spark,
                schema,
                [{"key": key, "value": value} for key, value in updates.items()],
            ),
            batch_id,
        )
        expected |= updates
        assert dict(values(table.read(), "key", "value")) == expected
    assert len(list(tmp_path.iterdir())) == 3
