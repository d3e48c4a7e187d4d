"""Ingestion: validate landing files and route them to Bronze or quarantine."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from tokentide.functions.sql import literal, only_if
from tokentide.layers.bronze import (
    IS_ACCEPTED,
    IS_QUARANTINED,
    compute_ingest_metrics,
    filter_json_files,
    screen_files,
)
from tokentide.runtime import cached, checkpoint, run_concurrently
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id

STAGE = "ingest"

FileValidator = Callable[[DataFrame], DataFrame]


def ingest(
    lake: Lake,
    target_date: date | None = None,
    run_id: str | None = None,
    screen: FileValidator = screen_files,
) -> DataFrame:
    """Overwrite Bronze and the quarantine table for one or all landing days and return the run metrics.

    ``screen`` is the file validator; pass ``screen_mixed_versions`` to also accept version 1 events.
    """
    run = StageRun(STAGE, run_id or new_run_id(), target_date)
    days = lake.landing.days(run.target_days)
    if not days:
        return lake.runs.stage_record(run.run_id, STAGE)

    def ingest_batch(batch: Sequence[date]) -> DataFrame:
        with cached(validate_files(lake.landing.read(batch), screen)) as files:
            *_, metrics = run_concurrently(
                lake.spark,
                [
                    lambda: lake.bronze.replace(files.filter(IS_ACCEPTED), batch),
                    lambda: lake.quarantine.replace(
                        build_quarantine_rows(files, run.started_at), batch
                    ),
                    lambda: checkpoint(compute_ingest_metrics(files)),
                ],
            )
        return metrics

    return lake.runs.record(
        run,
        reduce(DataFrame.union, map(ingest_batch, batched(days, lake.days_per_pass))),
    )


def validate_files(files: DataFrame, screen: FileValidator = screen_files) -> DataFrame:
    """Validate the JSON files, keeping the raw content only for quarantined files."""
    return screen(filter_json_files(files)).selectExpr(
        "* EXCEPT (file_content)",
        f"{only_if(IS_QUARANTINED, 'file_content')} AS original_content",
    )


def build_quarantine_rows(
    validated_df: DataFrame, quarantined_at: datetime
) -> DataFrame:
    """Build quarantine table rows for the files that failed validation."""
    return validated_df.filter(IS_QUARANTINED).selectExpr(
        "event_date",
        "source_file AS original_filename",
        "IF(is_valid_utf8(original_content), original_content, NULL) AS original_content",
        "IF(is_valid_utf8(original_content), NULL, binary(original_content)) AS original_bytes",
        "quarantine_reason",
        "missing_keys",
        f"{literal(quarantined_at)} AS quarantine_timestamp",
    )
