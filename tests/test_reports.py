"""Tests for reports on a small data lake: parameters, missing partitions and missing tables."""

import json
from datetime import timedelta

import pytest

from tests.support.events import (
    DAY,
    NEXT_DAY,
    as_bronze,
    to_event_json,
    feedback,
    write_landing_files,
    login,
    collect_records,
    response,
    create_silver_df,
    values,
    write_parquet,
)
from tokentide import cli
from tokentide.plans.aggregate import aggregate, write_gold
from tokentide.reports import daily, events, loads, ranges
from tokentide.schema.tables import BRONZE_SCHEMA, RATE_HISTORY_SCHEMA, USERS_SCHEMA
from tokentide.sources.lake import open_lake

LAST_DAY = DAY + timedelta(days=3)
RANGE_REPORTS = [
    ranges.daily_kpis,
    ranges.model_reliability,
    ranges.model_perf_trend,
    ranges.user_activity_trend,
    ranges.feedback_trend,
    loads.data_quality,
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def store(spark, root):
    lake = open_lake(spark, root)
    lake.silver.replace(
        create_silver_df(
            spark,
            response(event_id="rated", total_latency_ms=100),
            *(
                response(
                    event_date=NEXT_DAY,
                    status="error",
                    user_id=user,
                    total_latency_ms=400,
                )
                for user in "abb"
            ),
            feedback(at=1, event_date=NEXT_DAY, response_id="rated", rating_value=4),
            feedback(
                at=2,
                event_date=NEXT_DAY,
                response_id="rated",
                feedback_type="thumbs_down",
            ),
            login(event_date=LAST_DAY, event_timestamp=None),
        )
    )
    aggregate(lake)
    return lake


def test_daily_reports_do_not_fall_back_to_earlier_dates(store):
    assert daily.model_perf_day(store).isEmpty()
    assert values(daily.conversation_stats_day(store), "event_date") == [LAST_DAY]
    assert daily.top_users_day(store, DAY + timedelta(days=2)).isEmpty()
    assert values(daily.top_users_day(store, NEXT_DAY, limit=1), "user_id") == ["b"]


def test_reports_read_only_requested_partitions(store):
    for report_df in (
        daily.model_perf_day(store, DAY),
        ranges.model_reliability(store, DAY, DAY),
    ):
        assert [f"event_date={DAY}" in file for file in report_df.inputFiles()] == [
            True
        ]


def test_model_reliability_weights_days_equally(store):
    reliability_df = ranges.model_reliability(store, DAY, LAST_DAY)
    assert values(reliability_df, "total_invocations", "avg_success_rate") == [
        (4, 50.0)
    ]


@pytest.mark.parametrize("report", RANGE_REPORTS)
def test_reversed_date_range_returns_empty_result_with_same_schema(store, report):
    reversed_range_df = report(store, LAST_DAY, DAY)
    assert (
        reversed_range_df.isEmpty()
        and reversed_range_df.dtypes == report(store, DAY, LAST_DAY).dtypes
    )


def test_missing_tables_produce_nulls_and_reduce_completeness(spark, lake):
    assert (
        daily.available_dates(lake).isEmpty() and daily.model_perf_day(lake).isEmpty()
    )
    lake.silver.replace(create_silver_df(spark, response()))
    write_gold(lake, [DAY], ["model_perf"])
    kpis_df = ranges.daily_kpis(lake, DAY, DAY)
    assert values(
        kpis_df, "total_invocations", "total_feedback", "total_conversations_started"
    ) == [(1, None, None)]
    assert values(
        loads.data_quality(lake, DAY, NEXT_DAY), "silver_rows", "gold_completeness"
    ) == [(0, 0.0), (1, 16.7)]


def test_feedback_latency_weights_responses_by_feedback_count_in_range(store):
    metric_columns = ("avg_rating", "sample_count", "avg_latency_ms")
    assert values(
        events.feedback_latency(store.silver, DAY, LAST_DAY), *metric_columns
    ) == [(2.5, 2, 280.0)]
    assert values(events.feedback_latency(store.silver, DAY, DAY), *metric_columns) == [
        (0.0, 0, 100.0)
    ]


def test_latency_heatmap_groups_by_timestamp_not_partition_date(store):
    heatmap_df = events.latency_heatmap(store.silver, NEXT_DAY, NEXT_DAY)
    assert values(heatmap_df, "day_of_week", "hour", "sample_count") == [(2, 12, 3)]


def test_recent_events_sorts_null_timestamps_last(store):
    assert (
        collect_records(events.recent_events(store.silver, limit=7))[-1]["event_type"]
        == "user_login"
    )
    assert values(events.recent_feedback(store.silver, limit=1), "feedback_type") == [
        "thumbs_down"
    ]
    assert values(
        events.recent_events(store.silver, DAY, "model_response"), "event_id"
    ) == ["rated"]


def test_cli_writes_report(spark, store, root, tmp_path):
    output_dir = tmp_path / "top"
    args = [
        "--root",
        root,
        "--date",
        str(NEXT_DAY),
        "--limit",
        "1",
        "--output",
        str(output_dir),
        "--format",
        "json",
    ]
    cli.main(["top_users_day", *args], spark)
    assert [
        json.loads(file.read_text())["user_id"] for file in output_dir.glob("*.json")
    ] == ["b"]


def test_cli_prints_analysis_for_date_range(spark, store, root, capsys):
    cli.main(["cost_concentration", "--root", root, "--to", str(DAY)], spark)
    rows = [
        line.replace(" ", "")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert rows[1:] == ["|ada|1|0.25|1|100.0|100.0|"]


def test_cli_runs_jobs_with_custom_root_paths(spark, tmp_path):
    write_landing_files(tmp_path / "inbox", DAY, {"a.json": to_event_json(login())})
    root_args = ["--root", str(tmp_path), "--landing-root", str(tmp_path / "inbox")]
    cli.main(["ingest", *root_args, "--mixed-versions"], spark)
    cli.main(["clean", *root_args, "--date", str(DAY)], spark)
    cli.main(["compact_landing", *root_args], spark)
    cli.main(["export_json", *root_args, "--path", str(tmp_path / "export")], spark)
    assert all(
        (tmp_path / table / f"event_date={DAY}").exists()
        for table in ("bronze", "silver", "archive", "export")
    )


def test_cli_merges_external_delivery(spark, tmp_path, capsys):
    write_parquet(tmp_path / "late.parquet", BRONZE_SCHEMA, [as_bronze(login())])
    cli.main(
        [
            "merge_delivery",
            "--root",
            str(tmp_path),
            "--delivery",
            str(tmp_path / "late.parquet"),
        ],
        spark,
    )
    assert str(DAY) in capsys.readouterr().out
    assert values(open_lake(spark, str(tmp_path)).silver.read(), "user_id") == ["ada"]


def test_cli_runs_lake_maintenance_jobs(spark, tmp_path):
    def run_cli(command, *args):
        cli.main([command, "--root", str(tmp_path), *map(str, args)], spark)

    lines = [
        to_event_json(response(user_id=None, userId=user)) for user in ("ada", "gone")
    ]
    write_landing_files(tmp_path / "landing", DAY, {"bundle.jsonl": "\n".join(lines)})
    (tmp_path / "change.json").write_text('{"other_names": {"userId": "user_id"}}')
    write_parquet(tmp_path / "users.parquet", USERS_SCHEMA, [{"user_id": "gone"}])
    write_parquet(tmp_path / "rates.parquet", RATE_HISTORY_SCHEMA, [])

    run_cli("ingest", "--bundles")
    run_cli("remove_users", "--users", tmp_path / "users.parquet")
    run_cli("backfill_schema", "--change", tmp_path / "change.json")
    run_cli(
        "book_usage",
        "--rates",
        tmp_path / "rates.parquet",
        "--path",
        tmp_path / "ledger",
        "--month",
        DAY,
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/ledger/statements"),
        "user_id",
        "unpriced_requests",
    ) == [("ada", 1)]


def test_cli_prints_and_writes_model_metrics(spark, store, root, tmp_path, capsys):
    cli.main(
        [
            "forecast_cost",
            "--root",
            root,
            "--cutoff",
            str(DAY),
            "--results",
            str(tmp_path),
        ],
        spark,
    )
    metrics = values(spark.read.parquet(f"{tmp_path}/quality"), "measure", "value")
    assert metrics and {f"{name}: {value}" for name, value in metrics} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_cli_help_includes_command_descriptions():
    assert "Models from least to most reliable" in cli.build_parser().format_help()
