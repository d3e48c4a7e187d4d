"""Tests for reading landing directories and overwriting date partitions. All file contents are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.events import (
    DAY,
    NEXT_DAY,
    create_bronze_df,
    write_landing_files,
    login,
    prompt,
    create_silver_df,
    values,
    write_parquet,
)
from tokentide import filesystem
from tokentide.audits.columns import column_coverage
from tokentide.layers.bronze import filter_json_files
from tokentide.runtime import (
    create_scratch_dir,
    get_checkpoint_dir,
    stored,
    tuned,
    workspace,
)
from tokentide.schema.tables import SILVER_SCHEMA


def test_landing_read_returns_full_content_of_every_json_file(lake):
    files = {
        "a b+c%20é.json": "{\n}\n",
        "empty.json": "",
        "_a.json": "1",
        ".a.json": "1",
        "[x]:*.json": "2",
    }
    write_landing_files(
        lake.landing.path, DAY, {**files, "a.json.tmp": "{}", "bundle.jsonl": "{}"}
    )
    write_landing_files(lake.landing.path, NEXT_DAY, {"later.json": "1"})
    for invalid_dir in (".2026-03-12", "20260313", "notes"):
        write_landing_files(lake.landing.path, invalid_dir, {"stray.json": "{}"})
    assert lake.landing.days() == [DAY, NEXT_DAY]
    assert (
        dict(values(lake.landing.read([DAY]), "source_file", "file_content")) == files
    )


@pytest.mark.parametrize("read_bytes", [1, 3, 1_000])
def test_bundle_lines_are_read_exactly_once_for_any_split_size(lake, read_bytes):
    write_landing_files(
        lake.landing.path,
        DAY,
        {"single.json": "1\n1", "bundle.jsonl": "2\n\n{cut\r\n2", "empty.jsonl": ""},
    )
    files_df = filter_json_files(
        replace(lake.landing, bundles=True, read_bytes=read_bytes).read()
    )
    expected_lines = {
        f"bundle.jsonl/{offset:015d}.json": line
        for offset, line in ((0, "2"), (3, "{cut"), (9, "2"))
    }
    assert values(files_df, "source_file", "file_content") == [
        *expected_lines.items(),
        ("single.json", "1\n1"),
    ]


def test_missing_tables_read_as_empty_with_expected_schema(lake):
    assert lake.silver.days() == lake.landing.days() == []
    assert lake.silver.read().dtypes == list(SILVER_SCHEMA.items())
    assert (
        lake.silver.read([DAY]).isEmpty()
        and lake.landing.read().isEmpty()
        and lake.runs.history().isEmpty()
    )


def test_unknown_event_types_round_trip_through_fallback_partition(spark, lake):
    event_types = [None, "", "../up", "Feedback", "feedback", "unlisted", "x" * 500]
    lake.bronze.replace(
        create_bronze_df(
            spark, *(login(event_type=event_type) for event_type in event_types)
        )
    )
    assert values(lake.bronze.read(), "event_type") == event_types
    assert filesystem.list_child_names(spark, lake.bronze.day_folder(DAY)) == [
        "event_type=feedback",
        "event_type=unlisted",
    ]


def test_partition_overwrite_removes_stale_event_types(spark, lake):
    lake.bronze.replace(
        create_bronze_df(spark, login(), prompt(), prompt(event_date=NEXT_DAY))
    )
    lake.bronze.replace(create_bronze_df(spark, login()), [DAY])
    actual = values(lake.bronze.read(), "event_date", "event_type")
    assert actual == [(DAY, "user_login"), (NEXT_DAY, "prompt_submitted")]


def test_empty_partitions_are_readable_by_spark_parquet_reader(spark, lake):
    lake.silver.replace(create_silver_df(spark, login()))
    lake.silver.replace(
        create_silver_df(spark), [DAY, NEXT_DAY], record_empty_days=True
    )
    parquet_df = spark.read.parquet(lake.silver.path)
    assert lake.silver.days() == [DAY, NEXT_DAY]
    assert parquet_df.isEmpty() and dict(parquet_df.dtypes) == SILVER_SCHEMA


def test_cleared_partition_is_not_listed_until_repopulated(spark, lake):
    lake.bronze.replace(create_bronze_df(spark, login(), prompt()))
    lake.bronze.replace(create_bronze_df(spark), [DAY, NEXT_DAY])
    assert (lake.bronze.days(), lake.bronze.vacated_days()) == ([], [DAY])
    lake.bronze.append(create_bronze_df(spark, login()))
    assert (lake.bronze.days(), lake.bronze.vacated_days()) == ([DAY], [])


def test_failed_overwrite_preserves_existing_partition(spark, lake):
    lake.silver.replace(create_silver_df(spark, login()))
    failing_df = create_silver_df(spark, login()).selectExpr(
        "* EXCEPT (user_id)", "string(raise_error('lost')) AS user_id"
    )
    with pytest.raises(Exception, match="lost"):
        lake.silver.replace(failing_df, [DAY])
    assert values(lake.silver.read(), "user_id") == ["ada"]


def test_append_does_not_commit_files_from_interrupted_write(spark, lake):
    uncommitted_file = Path(
        lake.silver.path,
        "_temporary",
        "0",
        "task_1_m_000000",
        f"event_date={DAY}",
        "part-0.parquet",
    )
    write_parquet(uncommitted_file, {"user_id": "string"}, [{"user_id": "ada"}])
    lake.silver.append(create_silver_df(spark, login()))
    assert values(lake.silver.read(), "user_id") == ["ada"]


def test_partitions_with_different_schemas_read_as_one_table(lake):
    write_parquet(
        Path(lake.silver.day_folder(DAY), "old.parquet"),
        {"user_id": "string"},
        [{"user_id": ""}],
    )
    evolved_schema = {"user_id": "string", "turn_count": "bigint"}
    write_parquet(
        Path(lake.silver.day_folder(NEXT_DAY), "new.parquet"),
        evolved_schema,
        [{"turn_count": 3}],
    )
    assert values(lake.silver.read(), "event_date", *evolved_schema) == [
        (DAY, "", None),
        (NEXT_DAY, None, 3),
    ]
    stored_columns_df = column_coverage(lake.silver).filter("was_stored")
    assert values(stored_columns_df, "event_date", "column_name", "non_null_count") == [
        (DAY, "user_id", 1),
        (NEXT_DAY, "turn_count", 1),
        (NEXT_DAY, "user_id", 0),
    ]


def test_scratch_dir_is_unique_and_under_checkpoint_dir(spark, tmp_path):
    assert create_scratch_dir(spark).startswith(get_checkpoint_dir(spark))
    assert create_scratch_dir(spark) != create_scratch_dir(spark)
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_small_file_is_fully_overwritten_with_either_rename_method(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(filesystem, "is_mounted", lambda *_: is_mounted)
    for content in (b"longer", b"\xffnew"):
        filesystem.write_small_file(spark, f"{tmp_path}/file", content)
        assert filesystem.read_small_file(spark, f"{tmp_path}/file") == content
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["file"]


def test_workspace_deletes_intermediate_files_and_keeps_results(spark):
    def all_files_exist(files):
        return all(filesystem.exists(spark, file) for file in files)

    with workspace(spark) as persist_result:
        with workspace(spark) as persist_inner_result:
            intermediate_df = persist_inner_result(stored(spark.range(3)))
        result_df = persist_result(intermediate_df)
        assert all_files_exist(intermediate_df.inputFiles())
    assert values(result_df, "id") == [0, 1, 2] and not all_files_exist(
        intermediate_df.inputFiles()
    )


def test_tuning_respects_session_config_and_resets_after_last_context_exits(spark):
    settings = {
        "spark.sql.shuffle.partitions": "999",
        "spark.sql.files.maxRecordsPerFile": "999",
    }
    with tuned(spark, settings):
        with tuned(spark, settings):
            assert spark.conf.get("spark.sql.shuffle.partitions") != "999"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "999"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_run_log_rejects_path_traversal_in_run_id(lake):
    with pytest.raises(ValueError):
        lake.runs.is_finished("../silver", "ingest")
