"""Streaming load jobs that use the same transforms and tables as the batch jobs."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokentide.functions.utc import start_of_day
from tokentide.layers.bronze import IS_ACCEPTED
from tokentide.operators.calendar import collect_days
from tokentide.plans.ingest import build_quarantine_rows, validate_files
from tokentide.plans.load import rebuild_days
from tokentide.runtime import cached, run_concurrently
from tokentide.sources.day_table import DayTable
from tokentide.sources.lake import Lake
from tokentide.streaming.launch import StreamConfig, start_parquet_append, start_stream

DEDUP_RETENTION_DAYS = 4
_COPY_SPREAD = 256


def start_ingest(
    files: DataFrame, lake: Lake, progress: StreamConfig
) -> StreamingQuery:
    """Ingest each new landing file into Bronze or the quarantine table, exactly once."""
    append_bronze = _make_idempotent_appender(lake.bronze, "source_file")
    append_quarantine = _make_idempotent_appender(lake.quarantine, "original_filename")

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(validate_files(batch_df)) as validated_df:
            days = collect_days(validated_df)
            run_concurrently(
                lake.spark,
                [
                    lambda: append_bronze(validated_df.filter(IS_ACCEPTED), days),
                    lambda: append_quarantine(
                        build_quarantine_rows(validated_df, datetime.now(UTC)), days
                    ),
                ],
            )

    return start_stream(
        lake.spark, files.writeStream.foreachBatch(ingest_batch), progress
    )


def start_gold_refresh(
    bronze: DataFrame, lake: Lake, progress: StreamConfig
) -> StreamingQuery:
    """Append each micro-batch to Bronze, then rebuild the affected Silver and Gold date partitions.

    Whole partitions are rebuilt because a late duplicate can replace a stored event and percentiles cannot
    be updated incrementally. The result always matches the batch jobs' output for the same rows.
    """
    append_bronze = _make_idempotent_appender(lake.bronze, "source_file")

    def refresh(batch_df: DataFrame, _batch_id: int) -> None:
        days = collect_days(batch_df)
        append_bronze(batch_df, days)
        rebuild_days(lake, days)

    return start_stream(lake.spark, bronze.writeStream.foreachBatch(refresh), progress)


def start_dedup(bronze: DataFrame, path: str, progress: StreamConfig) -> StreamingQuery:
    """Deduplicate events by partition date and event ID, and append them to the table at ``path``.

    IDs are evicted from state once their partition date is more than four days behind the latest, so
    partitions must arrive roughly in order. The event timestamp is an unvalidated string and is not used.
    """
    dedup_keys = ["folder_time", "event_id"]
    # Streaming deduplication has no map-side combine. Emulate it with a first pass on a salted key,
    # so that a hot key is partially deduplicated across many tasks before it is shuffled to one.
    deduplicated_df = (
        bronze.selectExpr(
            "*",
            f"{start_of_day('event_date')} AS folder_time",
            f"pmod(xxhash64(source_file), {_COPY_SPREAD}) AS salt",
        )
        .withWatermark("folder_time", f"{DEDUP_RETENTION_DAYS + 1} days")
        .dropDuplicates([*dedup_keys, "salt"])
        .dropDuplicates(dedup_keys)
    )
    return start_parquet_append(
        deduplicated_df.drop("folder_time", "salt"), path, progress
    )


def _make_idempotent_appender(
    table: DayTable, file_key: str
) -> Callable[[DataFrame, list[date]], None]:
    """Return a replay-safe append function for a single run of a streaming query.

    Only a run's first batch can be a replay of one written by the previous run. That batch is
    checked against the stored file names; later batches are appended without reading the table,
    so no other job may load their files.
    """
    may_be_replay = True

    def append(df: DataFrame, days: list[date]) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            table.append_missing(df, [file_key], days)
        else:
            table.append(df)
        may_be_replay = False

    return append
