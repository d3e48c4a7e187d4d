"""Filesystem tests for batch jobs: reruns, restarts, empty days and merges. Malformed files are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.events import (
    DAY,
    NEXT_DAY,
    to_event_json,
    create_bronze_df,
    feedback,
    create_landing_df,
    create_df,
    write_landing_files,
    make_landing_row,
    login,
    prompt,
    collect_records,
    response,
    create_silver_df,
    values,
)
from tests.support.stores import data_files, is_reconciled
from tests.support.tangled import generate_messy_events
from tokentide.layers.bronze import screen_files
from tokentide.layers.silver import cast_to_silver_schema
from tokentide.plans import aggregate, queries
from tokentide.plans.clean import clean
from tokentide.plans.compact import (
    ArchiveMismatchError,
    LandingArchive,
    compact_landing,
    verify_archive,
)
from tokentide.plans.export import export_json
from tokentide.plans.ingest import ingest
from tokentide.plans.load import load, rebuild_days
from tokentide.plans.refile import refile, with_derived_date
from tokentide.plans.replay import replay_quarantine
from tokentide.reports.loads import data_quality, load_summary, run_history
from tokentide.schema.events import FIELD_TYPES, declared_fields
from tokentide.schema.tables import LANDING_SCHEMA, SILVER_SCHEMA
from tokentide.sources.extracts import read_extract


def test_missing_root_or_partition_is_a_no_op(lake, tmp_path):
    assert load(lake).isEmpty()
    assert replay_quarantine(lake).isEmpty()
    assert list(tmp_path.iterdir()) == []
    write_landing_files(lake.landing.path, DAY, {"a.json": to_event_json(login())})
    assert load(lake, NEXT_DAY).isEmpty()
    assert data_files(tmp_path) == []


def test_rerun_overwrites_only_target_partition_in_every_layer(lake):
    initial_files = {
        "a.json": to_event_json(response()),
        "b.json": "{",
        "c.json": to_event_json(prompt(user_id=None)),
    }
    write_landing_files(lake.landing.path, DAY, initial_files)
    write_landing_files(
        lake.landing.path, NEXT_DAY, {"a.json": to_event_json(response())}
    )
    columns = (
        "event_date",
        "landing_files",
        "quarantined_files",
        "rejected_rows",
        "silver_rows",
        "total_cost_usd",
    )
    assert values(load_summary(lake, load(lake)), *columns) == [
        (DAY, 3, 1, 1, 1, 0.25),
        (NEXT_DAY, 1, 0, 0, 1, 0.25),
    ]
    tables = [lake.bronze, lake.silver, *lake.gold.values()]
    next_day_files = [data_files(table.day_folder(NEXT_DAY)) for table in tables]

    write_landing_files(
        lake.landing.path, DAY, {name: to_event_json(login()) for name in initial_files}
    )
    assert values(load_summary(lake, load(lake, DAY)), *columns) == [
        (DAY, 3, 0, 0, 3, 0.0)
    ]
    assert lake.quarantine.read().isEmpty() and lake.rejects.read().isEmpty()
    assert values(lake.gold["model_perf"].read(), "event_date") == [NEXT_DAY]
    assert [
        data_files(table.day_folder(NEXT_DAY)) for table in tables
    ] == next_day_files
    assert is_reconciled(lake)


def test_interrupted_load_resumes_after_last_completed_stage(lake, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    write_landing_files(lake.landing.path, DAY, {"a.json": to_event_json(response())})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(aggregate, "write_gold", raise_interrupted)
        load(lake, run_id="nightly")
    files_before = data_files(lake.bronze.path) + data_files(lake.silver.path)
    assert not is_reconciled(lake)

    load(lake, run_id="nightly")
    assert data_files(lake.bronze.path) + data_files(lake.silver.path) == files_before
    assert is_reconciled(lake)
    history = collect_records(run_history(lake))
    assert [stage["stage"] for stage in history] == ["aggregate", "clean", "ingest"]
    assert all(
        stage["duration_seconds"] > 0 and stage["days"] == 1 for stage in history
    )


def test_invalid_utf8_and_empty_files_are_quarantined(lake):
    invalid_utf8 = to_event_json(login()).encode().replace(b"ada", b"\xff\xfe")
    write_landing_files(
        lake.landing.path, DAY, {"garbled.json": invalid_utf8, "empty.json": b""}
    )
    ingest(lake)
    assert values(replay_quarantine(lake), "outcome") == ["unrepairable"] * 2
    quarantined_rows = values(
        lake.quarantine.read(),
        "quarantine_reason",
        "original_content",
        "original_bytes",
    )
    assert quarantined_rows == [
        ("invalid_utf8", None, invalid_utf8),
        ("malformed_json", "", None),
    ]
    assert lake.bronze.days() == []


def test_partition_emptied_by_reload_is_treated_as_never_populated(spark, lake):
    write_landing_files(lake.landing.path, DAY, {"a.json": to_event_json(response())})
    load(lake)
    write_landing_files(lake.landing.path, DAY, {"a.json": "{"})
    assert values(
        load_summary(lake, load(lake)), "quarantined_files", "total_invocations"
    ) == [(1, None)]
    assert values(
        data_quality(lake, DAY, DAY),
        "landing_files",
        "silver_rows",
        "gold_tables_found",
    ) == [(1, 0, 0)]

    lake.silver.append(create_silver_df(spark, login()))
    assert rebuild_days(lake, [DAY]) == []
    assert values(lake.silver.read(), "event_type") == ["user_login"]


def test_all_partitions_are_loaded_with_single_day_batches(lake):
    for day in (DAY, NEXT_DAY):
        write_landing_files(lake.landing.path, day, {"a.json": to_event_json(login())})
    for stage, metric in ((ingest, "bronze_rows"), (clean, "rows_out")):
        metrics_df = stage(replace(lake, days_per_pass=1))
        assert values(
            metrics_df.filter(metrics_df.metric == metric), "event_date", "metric_value"
        ) == [(DAY, 1), (NEXT_DAY, 1)]
    assert values(lake.silver.read(), "event_date") == [DAY, NEXT_DAY]


def test_partition_without_valid_rows_is_built_as_empty(spark, lake):
    lake.bronze.replace(create_bronze_df(spark, login(user_id=None)))
    assert rebuild_days(lake, [DAY, NEXT_DAY]) == [DAY]
    assert all(table.days() == [DAY] for table in [lake.silver, *lake.gold.values()])
    assert [
        name for name, table in lake.gold.items() if not table.read().isEmpty()
    ] == ["conversation_stats"]
    assert values(
        lake.gold["conversation_stats"].read(),
        "total_conversations_started",
        "avg_turns",
    ) == [(0, None)]


def test_silver_files_are_sorted_by_event_timestamp(spark, lake):
    lake.bronze.replace(
        create_bronze_df(
            spark,
            *(
                make_event(at=i * 7 % 31)
                for i in range(30)
                for make_event in (login, prompt)
            ),
        )
    )
    clean(lake)
    (file,) = data_files(lake.silver.path)
    timestamps = pq.ParquetFile(file).read()["event_timestamp"].to_pylist()
    assert len(timestamps) == 60 and timestamps == sorted(timestamps)


def test_json_export_round_trips_through_ingestion(spark, tmp_path):
    events_df = create_df(
        spark,
        SILVER_SCHEMA,
        [
            *generate_messy_events(300),
            feedback(at=0.000001, user_id='line\n"two"\u2028'),
        ],
    )
    assert export_json(create_silver_df(spark), str(tmp_path)).isEmpty()
    exported_df = export_json(events_df, str(tmp_path))
    for row in collect_records(exported_df):
        fields = json.loads(row["payload"])
        assert list(fields) == sorted(declared_fields(row["event_type"]))
        assert (len(fields), fields["event_id"]) == (row["key_count"], row["event_id"])
    landing_df = exported_df.selectExpr(
        "event_date", "'a.json' AS source_file", "payload AS file_content"
    )
    assert values(
        cast_to_silver_schema(screen_files(landing_df)), *FIELD_TYPES
    ) == values(events_df, *FIELD_TYPES)


def test_compaction_archives_all_json_into_one_file_per_small_partition(spark, samples):
    data_dir = str(samples / "sf0.01")
    archived_df = queries.landing_compaction(spark, data_dir)
    source_df = read_extract(spark, data_dir, "landing_files").filter(
        "source_file LIKE '%.json'"
    )
    assert values(archived_df, *LANDING_SCHEMA) == values(source_df, *LANDING_SCHEMA)
    assert all(
        len(row["file_content"].encode()) == row["content_bytes"]
        for row in collect_records(archived_df)
    )
    days, archive_files = zip(*set(values(archived_df, "event_date", "archive_file")))
    assert len(set(days)) == len(set(archive_files)) == len(days)


def test_archive_can_be_used_as_landing_source(spark, lake, tmp_path):
    write_landing_files(
        lake.landing.path, DAY, {"_a.json": to_event_json(login()), ".empty.json": ""}
    )
    archive = LandingArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        assert values(compact_landing(lake.landing, archive), "source_file") == [
            ".empty.json",
            "_a.json",
        ]
    ingest(replace(lake, landing=archive))
    assert (lake.bronze.read().count(), lake.quarantine.read().count()) == (1, 1)


def test_only_large_partitions_are_split_across_archive_files(spark, tmp_path):
    landing_rows = [make_landing_row(f"{i}.json", "x" * 100) for i in range(950)]
    archive = LandingArchive(spark, str(tmp_path), file_bytes=20_000)
    archive.replace(
        create_df(
            spark,
            LANDING_SCHEMA,
            [
                *landing_rows,
                *(row | {"event_date": NEXT_DAY} for row in landing_rows[:150]),
            ],
        )
    )
    assert [len(data_files(archive.day_folder(day))) for day in (DAY, NEXT_DAY)] == [
        5,
        1,
    ]


def test_altered_archive_fails_verification(spark):
    with pytest.raises(ArchiveMismatchError, match=str(DAY)):
        verify_archive(
            create_landing_df(spark, {"a.json": "12"}),
            create_landing_df(spark, {"a.json": "21"}),
        )


def test_refile_repartitions_by_derived_event_date_only_once(spark, tmp_path):
    late_event = login(event_date=DAY + timedelta(days=3))
    future_event = login(at=43_200, event_date=DAY)
    repartitioned_df = refile(
        create_silver_df(spark, late_event, future_event, login(event_timestamp=None)),
        str(tmp_path),
    )
    assert values(repartitioned_df, "event_date", "days_moved") == [
        (DAY, 0),
        (DAY, 3),
        (NEXT_DAY, -1),
    ]
    assert values(with_derived_date(repartitioned_df), "days_moved") == [0, 0, 0]
    with pytest.raises(FileExistsError):
        refile(create_silver_df(spark, late_event), str(tmp_path))


def test_refile_preserves_events_before_year_one(spark, tmp_path):
    year_zero_df = cast_to_silver_schema(
        create_bronze_df(spark, login(event_timestamp="0001-01-01T00:00:00+01:00"))
    )
    repartitioned_df = refile(year_zero_df, str(tmp_path / "refiled"))
    assert values(repartitioned_df.selectExpr("string(event_date) AS day"), "day") == [
        "0000-12-31"
    ]
    assert refile(create_silver_df(spark), str(tmp_path / "empty")).isEmpty()
