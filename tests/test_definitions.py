"""Check that queries return the same results as their reference SQL definitions."""

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.events import write_parquet
from tests.support.tangled import generate_messy_events
from tokentide.audits import queries as audits
from tokentide.definitions import load_sql
from tokentide.plans import queries as plans
from tokentide.reports import queries as reports
from tokentide.schema.events import FIELD_TYPES
from tokentide.streaming import queries as streaming

STORE_BACKED_QUERIES = [
    plans.landing_quarantine,
    plans.ingest_metrics,
    plans.schema_version_route,
    plans.bronze_to_silver,
    plans.silver_rejects,
    plans.silver_merge,
    plans.quarantine_replay,
    plans.silver_to_gold,
    plans.landing_to_gold,
    plans.single_day_rerun,
    plans.store_rebuild,
    plans.schema_backfill,
    plans.gold_publish,
    plans.legacy_upgrade,
    plans.derive_event_date,
    audits.layer_reconcile,
    reports.daily_kpis,
    reports.model_reliability,
    reports.model_perf_trend,
    reports.user_activity_trend,
    reports.feedback_trend,
    reports.model_perf_day,
    reports.top_users_day,
    reports.conversation_stats_day,
    reports.prompt_analytics_day,
    reports.feedback_summary_day,
    reports.feedback_categories_day,
    reports.available_dates,
    reports.data_quality,
]
LOAD_STREAMS = {
    streaming.stream_ingest: "file_destinations",
    streaming.stream_gold_refresh: "refreshed_model_perf",
}
SILVER_STREAMS = {
    streaming.stream_model_health: "model_health",
    streaming.stream_feedback_join: "feedback_pairs",
    streaming.stream_open_conversations: "open_conversations",
    streaming.stream_user_totals: "user_totals",
    streaming.stream_activity_bursts: "activity_bursts",
}


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tangled")
    write_parquet(
        data_dir / "silver_events.parquet", FIELD_TYPES, generate_messy_events()
    )
    return str(data_dir)


def assert_matches_definition(spark, query, data_dir):
    expected = run_sql(
        load_sql((LOAD_STREAMS | SILVER_STREAMS).get(query, query.__name__)), data_dir
    )
    assert expected.num_rows > 0
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        expected,
        ordered=query.__module__ == reports.__name__,
    )


@pytest.mark.parametrize("query", [*STORE_BACKED_QUERIES, *LOAD_STREAMS])
def test_query_matches_sql_on_sample_tables(spark, samples, query):
    assert_matches_definition(spark, query, str(samples / "sf0.01"))


@pytest.mark.parametrize("query", SILVER_STREAMS)
def test_stream_matches_sql_with_ties_nulls_and_late_rows(spark, tangled_dir, query):
    assert_matches_definition(spark, query, tangled_dir)


def test_bronze_matches_sql_on_sample_tables(spark, samples):
    """Compare costs numerically because the same value can have different string representations."""
    data_dir = str(samples / "sf0.01")
    bronze_df = plans.landing_to_bronze(spark, data_dir)
    actual_df = bronze_df.withColumn(
        "estimated_cost_usd", bronze_df.estimated_cost_usd.try_cast("double")
    )
    cost_cast_sql = "TRY_CAST(estimated_cost_usd AS DOUBLE) AS estimated_cost_usd"
    expected = run_sql(
        f"SELECT * REPLACE ({cost_cast_sql}) FROM ({load_sql('landing_to_bronze')})",
        data_dir,
    )
    assert_same_rows(actual_df.toArrow(), expected)
