"""Run each batch job on a directory of extracts, using scratch storage, and return its output."""

from collections.abc import Collection
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tokentide.audits.reconcile import assert_reconciled
from tokentide.functions.sql import is_in
from tokentide.layers.bronze import screen_mixed_versions
from tokentide.layers.silver import get_rejected_events
from tokentide.plans.admission import deduplicate_arrivals, prefilter_arrivals
from tokentide.plans.aggregate import aggregate, gold_counts, write_gold
from tokentide.plans.amend import backfill_schema
from tokentide.plans.clean import clean
from tokentide.plans.compact import LandingArchive, compact_landing
from tokentide.plans.export import export_json
from tokentide.plans.ingest import ingest, build_quarantine_rows, validate_files
from tokentide.plans.load import load, rebuild_days
from tokentide.plans.merge import merge_delivery, read_silver_with_origin
from tokentide.plans.migrate import migrate
from tokentide.plans.publish import publish_gold, read_published_rows
from tokentide.plans.refile import refile
from tokentide.plans.replay import replay_quarantine
from tokentide.reports import loads
from tokentide.runtime import run_concurrently, create_scratch_dir
from tokentide.schema.amendments import Amendments
from tokentide.schema.tables import BRONZE_EVENTS_SCHEMA
from tokentide.sources.extracts import open_extract, read_extract, read_silver
from tokentide.sources.lake import create_scratch_lake

CORRECTED_DAYS = (date(2026, 3, 14), date(2026, 3, 22), date(2026, 4, 8))
CLIENT_RELEASE = Amendments(
    added_fields={"client_build": "bigint"},
    other_names={"userId": "user_id"},
    added_values={"subscription_tier": ["pro_beta", "trial_beta"]},
)

# Fields sufficient to distinguish conflicting duplicates of an event.
_COMPARISON_FIELDS = (
    "event_type",
    "event_timestamp",
    "user_id",
    "subscription_tier",
    "prompt_char_count",
    "total_latency_ms",
    "estimated_cost_usd",
)


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files and return Bronze: one row of raw strings per accepted file."""
    lake = create_scratch_lake(spark, data_dir, landing="landing_files")
    ingest(lake)
    return lake.bronze.read().select(*BRONZE_EVENTS_SCHEMA)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landing files that fail validation and return their content and quarantine reason."""
    lake = create_scratch_lake(spark, data_dir, landing="landing_files")
    lake.quarantine.replace(
        build_quarantine_rows(validate_files(lake.landing.read()), datetime.now(UTC)),
        lake.landing.days(),
    )
    return lake.quarantine.read().drop("quarantine_timestamp", "original_bytes")


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files and return the run metrics totaled across all days."""
    return loads.ingest_totals(
        ingest(create_scratch_lake(spark, data_dir, landing="landing_files"))
    )


def schema_version_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with mixed schema versions and return each file's routing outcome and renamed fields."""
    lake = create_scratch_lake(spark, data_dir, landing="landing_files")
    ingest(lake, screen=screen_mixed_versions)
    return loads.version_outcomes(lake)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing files into an archive, verify it and return its contents."""
    return compact_landing(
        open_extract(spark, data_dir, "landing_files"),
        LandingArchive(spark, create_scratch_dir(spark)),
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, cast and validate Bronze, and return the resulting Silver table."""
    lake = create_scratch_lake(spark, data_dir, bronze="bronze_events")
    clean(lake)
    return lake.silver.read()


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid Bronze rows to the rejects table and return the fields that failed validation in each."""
    lake = create_scratch_lake(spark, data_dir, bronze="bronze_events")
    days = lake.bronze.days()
    lake.rejects.replace(
        get_rejected_events(
            deduplicate_arrivals(lake, *prefilter_arrivals(lake, days))
        ),
        days,
    )
    return lake.rejects.read().select(
        "event_date",
        "source_file",
        "event_id",
        "event_type",
        "reject_reason",
        "invalid_enums",
        "missing_fields",
    )


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Bronze delivery into an existing Silver table and return all events with their origin.

    The Silver extract has no lineage, so any row with a ``source_file`` came from the delivery.
    """
    lake = create_scratch_lake(spark, data_dir)
    lake.silver.replace(read_silver(spark, data_dir))
    merge_delivery(lake, read_extract(spark, data_dir, "bronze_events"))
    origin = "IF(source_file IS NULL, 'stored', 'added') AS origin"
    return lake.silver.read().selectExpr(
        "event_date", "event_id", origin, *_COMPARISON_FIELDS
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quarantined files, replay their events into an existing Silver table and return each outcome."""
    lake = create_scratch_lake(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: lake.silver.replace(read_silver(spark, data_dir)),
            lambda: lake.quarantine.replace(
                read_extract(spark, data_dir, "quarantine_files")
            ),
        ],
    )
    return replay_quarantine(lake)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the six Gold tables, and return their row counts and control totals per day."""
    return gold_counts(
        aggregate(create_scratch_lake(spark, data_dir, silver="silver_events"))
    )


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end load and return the file outcomes and Gold totals per day."""
    lake = create_scratch_lake(spark, data_dir, landing="landing_files")
    return loads.load_summary(lake, load(lake))


def single_day_rerun(
    spark: SparkSession, data_dir: str, days: Collection[date] = CORRECTED_DAYS
) -> DataFrame:
    """Rebuild the given days from corrected Bronze data and return the totals for every day in the lake."""
    lake = create_scratch_lake(spark, data_dir, bronze="bronze_events")
    lake.silver.replace(read_silver(spark, data_dir))
    write_gold(lake, lake.silver.days())
    rebuilt_days = rebuild_days(lake, days)
    return loads.stored_day_totals(lake).selectExpr(
        "event_date",
        f"{is_in('event_date', rebuilt_days)} AS rebuilt",
        "* EXCEPT (event_date)",
    )


def store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, replay, merge and reload, then rebuild Silver and Gold in empty directories and return the new Silver."""
    lake = create_scratch_lake(spark, data_dir, landing="landing_files")
    load(lake)
    replay_quarantine(lake)
    merge_delivery(lake, read_extract(spark, data_dir, "bronze_events"))
    load(lake)

    empty_lake = create_scratch_lake(spark, data_dir)
    rebuilt_lake = replace(
        lake, landing=empty_lake.landing, silver=empty_lake.silver, gold=empty_lake.gold
    )
    rebuild_days(rebuilt_lake)
    assert_reconciled(rebuilt_lake)
    return read_silver_with_origin(rebuilt_lake).select(
        "event_date", "event_id", "origin", *_COMPARISON_FIELDS
    )


def schema_backfill(
    spark: SparkSession, data_dir: str, change: Amendments = CLIENT_RELEASE
) -> DataFrame:
    """Load the landing files, backfill an event schema change and return the updated Silver table."""
    lake = create_scratch_lake(spark, data_dir, landing="landing_files")
    load(lake)
    join_keys = ["event_date", "source_file"]
    recovered_df = backfill_schema(lake, change).selectExpr(
        *join_keys, "true AS recovered"
    )
    events = (
        lake.current()
        .silver.read()
        .join(recovered_df, join_keys, "left")
        .fillna(False, ["recovered"])
    )
    output_columns = (
        "event_id",
        "event_type",
        "event_timestamp",
        "user_id",
        "subscription_tier",
        *change.added_fields,
    )
    return events.select(*join_keys, *output_columns, "recovered")


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, publish it as one file per day and table, and return each row's position in its file."""
    lake = create_scratch_lake(spark, data_dir, silver="silver_events")
    path = create_scratch_dir(spark)
    write_gold(lake, lake.silver.days())
    publish_gold(lake, path)
    return read_published_rows(spark, path)


def legacy_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the version 1 archive and return the stored version 2 events."""
    legacy = read_extract(spark, data_dir, "legacy_events")
    prices = read_extract(spark, data_dir, "model_prices")
    return migrate(legacy, prices, create_scratch_dir(spark))


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition Silver by event-time date and return how many days each event moved."""
    repartitioned_df = refile(read_silver(spark, data_dir), create_scratch_dir(spark))
    return repartitioned_df.select(
        "folder_date",
        "event_id",
        "event_type",
        "event_timestamp",
        "event_date",
        "days_moved",
    )


def events_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Silver in the producers' JSON format and return each event's payload."""
    return export_json(read_silver(spark, data_dir), create_scratch_dir(spark))
