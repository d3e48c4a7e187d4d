"""Backfill each streaming job from a directory of extracts into scratch storage, and return its output table.

The job stops after each chunk of input and resumes from its checkpoint for the next.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tokentide.reports.loads import file_destinations
from tokentide.runtime import create_scratch_dir, tuned
from tokentide.schema.tables import BRONZE_SCHEMA, to_ddl
from tokentide.sources.extracts import Extract, open_extract
from tokentide.sources.lake import create_scratch_lake
from tokentide.streaming import activity, bursts, loads, monitoring
from tokentide.streaming.backfill import backfill
from tokentide.streaming.launch import StreamConfig


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive, and return each file's destination."""
    lake = create_scratch_lake(spark, data_dir)
    _run_to_completion(
        open_extract(spark, data_dir, "landing_files"), loads.start_ingest, lake
    )
    return file_destinations(lake).drop("file_bytes")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Bronze stream and return the remaining events."""
    path = create_scratch_dir(spark)
    _run_to_completion(
        open_extract(spark, data_dir, "bronze_events"), loads.start_dedup, path
    )
    deduplicated_df = spark.read.schema(to_ddl(BRONZE_SCHEMA)).parquet(path)
    return deduplicated_df.select(
        "event_date", "event_id", "source_file", "event_type", "event_timestamp"
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver and Gold from the Bronze stream, and return the Gold model performance table."""
    lake = create_scratch_lake(spark, data_dir)
    _run_to_completion(
        open_extract(spark, data_dir, "bronze_events"), loads.start_gold_refresh, lake
    )
    return lake.gold["model_perf"].read()


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's failures, latency and alert flag per one-hour sliding window."""
    table = monitoring.model_health_table(spark, create_scratch_dir(spark))
    extract = open_extract(spark, data_dir, "silver_events").narrowed(
        monitoring.MODEL_HEALTH_INPUT_COLUMNS
    )
    _run_to_completion(extract, monitoring.start_model_health, table)
    return table.read()


def stream_feedback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feedback enriched with its response's model and latency by a streaming join."""
    path = create_scratch_dir(spark)
    extract = open_extract(spark, data_dir, "silver_events").narrowed(
        monitoring.FEEDBACK_JOIN_INPUT_COLUMNS
    )
    _run_to_completion(extract, monitoring.start_feedback_join, path)
    return spark.read.schema(to_ddl(monitoring.FEEDBACK_PAIRS_SCHEMA)).parquet(path)


def stream_open_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open conversations with their cost so far, flagging those that appear abandoned."""
    table = activity.conversations_table(spark, create_scratch_dir(spark))
    extract = open_extract(spark, data_dir, "silver_events").narrowed(
        activity.CONVERSATIONS_INPUT_COLUMNS
    )
    _run_to_completion(extract, activity.start_conversations, table)
    return activity.open_conversations(table)


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current tier and running totals of requests, tokens and cost."""
    table = activity.user_totals_table(spark, create_scratch_dir(spark))
    extract = open_extract(spark, data_dir, "silver_events").narrowed(
        activity.USER_TOTALS_INPUT_COLUMNS
    )
    _run_to_completion(extract, activity.start_user_totals, table)
    return table.read()


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity bursts, separated by more than 30 minutes of inactivity."""
    table = bursts.BurstTable(spark, create_scratch_dir(spark))
    _run_to_completion(
        open_extract(spark, data_dir, "silver_events").narrowed(
            bursts.BURSTS_INPUT_COLUMNS
        ),
        bursts.start_activity_bursts,
        table,
    )
    return table.read().drop("is_open")


def _run_to_completion[Target](
    extract: Extract,
    start_query: Callable[[DataFrame, Target, StreamConfig], StreamingQuery],
    target: Target,
) -> None:
    """Backfill ``target`` by running a streaming query over the whole extract.

    Streaming never coalesces small shuffle partitions, so use one per core unless the session overrides it.
    """
    spark = extract.spark
    scratch_dir = create_scratch_dir(extract.spark)
    config = StreamConfig(f"{scratch_dir}/checkpoint")
    with tuned(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        backfill(
            extract,
            f"{scratch_dir}/inbox",
            lambda stream_df: start_query(stream_df, target, config),
        )
