"""Check physical plans for performance regressions that would go unnoticed on small datasets."""

import re

import pytest

from tests.support.events import (
    DAY,
    write_landing_files,
    login,
    response,
    create_silver_df,
)
from tokentide import cli
from tokentide.analytics.conversations import prompt_response_turns
from tokentide.analytics.cost import cost_spike_drilldown
from tokentide.analytics.feedback import feedback_by_model, feedback_by_prompt_category
from tokentide.analytics.users import segment_usage
from tokentide.audits.producers import schema_drift
from tokentide.layers import gold
from tokentide.layers.bronze import repair_files
from tokentide.layers.silver import deduplicate_and_validate
from tokentide.operators import dedup
from tokentide.plans.ingest import validate_files
from tokentide.runtime import stored
from tokentide.sources.day_table import DayTable
from tokentide.sources.extracts import read_extract, read_silver


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", 1_000)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "transform", [*cli.ANALYSES, *(table.build for table in gold.GOLD_TABLES.values())]
)
def test_plan_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    spark, data_dir, plan, transform
):
    plan_text = plan(transform(read_silver(spark, data_dir)))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_text)
    assert all(
        read_schema.count(":") <= 12
        for read_schema in re.findall("ReadSchema: (.*)", plan_text)
    )


def test_event_type_filter_is_pushed_down(spark, data_dir, plan):
    plan_text = plan(gold.model_perf(read_silver(spark, data_dir)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_type,model_response\)", plan_text
    )


@pytest.mark.parametrize(
    "analysis", [feedback_by_prompt_category, feedback_by_model, prompt_response_turns]
)
def test_silver_is_scanned_and_deduplicated_once(
    spark, data_dir, plan, configure, monkeypatch, analysis
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    checkpoint_plans = []
    monkeypatch.setattr(
        dedup, "stored", lambda df: checkpoint_plans.append(plan(df)) or stored(df)
    )
    downstream_plan = plan(analysis(read_silver(spark, data_dir)))
    (dedup_plan,) = checkpoint_plans
    assert dedup_plan.count("silver_events") == dedup_plan.count(") Exchange") == 1
    assert "silver_events" not in downstream_plan


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan):
    bronze_df = read_extract(spark, data_dir, "bronze_events")
    silver_df = read_silver(spark, data_dir)
    for df in (deduplicate_and_validate(bronze_df), cost_spike_drilldown(silver_df)):
        assert re.search(r"row_number\(\), \d, Partial", plan(df))


def test_landing_file_listing_is_distributed_and_content_is_not_shuffled(lake, plan):
    write_landing_files(lake.landing.path, DAY, {"a.json": "{}"})
    plan_text = plan(lake.landing.listing()) + plan(validate_files(lake.landing.read()))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan_text)
    assert "LocalTableScan" not in plan_text and "content" not in shuffle_input


def test_repair_files_does_not_shuffle(spark, data_dir, plan):
    assert "Exchange" not in plan(
        repair_files(read_extract(spark, data_dir, "quarantine_files"))
    )


def test_schema_drift_filter_does_not_reparse_json(spark, data_dir, plan):
    assert (
        plan(schema_drift(read_extract(spark, data_dir, "landing_files"))).count(
            "parseJson"
        )
        == 1
    )


def test_skewed_session_triggers_adaptive_skew_join(spark, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    events_df = create_silver_df(spark, login(), response()).selectExpr(
        "*", "explode(sequence(1, 30000)) AS n"
    )
    usage_df = segment_usage(
        events_df.selectExpr(
            "* EXCEPT (session_id, user_id)",
            "string(IF(n % 3 = 0, 0, n)) AS session_id",
            "md5(string(n)) AS user_id",
        )
    )
    usage_df.collect()
    assert "skew=true" in plan(usage_df)


def test_large_date_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    table = DayTable(spark, str(tmp_path), {"event_date": "date", "text": "string"})
    table.replace(
        spark.range(0, 50_000, 1, 8).selectExpr(
            f"DATE'{DAY}' AS event_date", "md5(string(id)) AS text"
        )
    )
    assert len(table.read([DAY]).inputFiles()) >= 4
