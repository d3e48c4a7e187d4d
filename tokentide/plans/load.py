"""Run the end-to-end load from landing files to Gold, or rebuild selected days."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tokentide.layers.bronze import screen_files
from tokentide.operators.small_tables import create_literal_df
from tokentide.plans import aggregate, clean, ingest
from tokentide.runtime import run_concurrently
from tokentide.sources.day_table import Days
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id


def load(
    lake: Lake,
    target_date: date | None = None,
    run_id: str | None = None,
    screen: ingest.FileValidator = screen_files,
) -> DataFrame:
    """Ingest, clean and aggregate one or all days, and return the run metrics of all three stages.

    Each stage reads only the persisted upstream layer and overwrites whole partitions, so an interrupted
    load is safe to rerun. Reusing the same ``run_id`` skips the completed stages.
    """
    run_id = run_id or new_run_id()

    def run_clean_stage() -> None:
        _clear_downstream_days(
            lake,
            lake.bronze.vacated_days(None if target_date is None else [target_date]),
        )
        clean.clean(lake, target_date, run_id)

    stages = {
        ingest.STAGE: lambda: ingest.ingest(lake, target_date, run_id, screen),
        clean.STAGE: run_clean_stage,
        aggregate.STAGE: lambda: aggregate.aggregate(lake, target_date, run_id),
    }
    for stage, run_stage in stages.items():
        if not lake.runs.is_finished(run_id, stage):
            run_stage()
    return lake.runs.run_record(run_id)


def rebuild_days(lake: Lake, days: Days = None) -> list[date]:
    """Rebuild Silver and Gold from Bronze and the additions for the given days, or all, and return the rebuilt days.

    Days without Bronze rows keep their existing data. Days outside the selection are not read or written.
    """
    run_id = new_run_id()
    rebuilt_days = lake.silver.days(
        clean.clean_days(lake, days, StageRun(clean.STAGE, run_id))
    )
    aggregate.aggregate_days(lake, rebuilt_days, StageRun(aggregate.STAGE, run_id))
    return rebuilt_days


def _clear_downstream_days(lake: Lake, days: Sequence[date]) -> None:
    """Clear the Silver, rejects and Gold partitions for days that no longer have any Bronze rows."""
    if days:
        tables = [lake.silver, lake.rejects, *lake.gold.values()]
        run_concurrently(
            lake.spark,
            [
                partial(
                    table.replace, create_literal_df(lake.spark, table.layout), days
                )
                for table in tables
            ],
        )
