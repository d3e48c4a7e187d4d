"""Backfill: apply an event schema change to historical data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns, only_if
from tokentide.layers.silver import EVENT_KEY, IS_VALID, with_validation_errors
from tokentide.operators.calendar import collect_days
from tokentide.operators.joins import join_null_safe
from tokentide.plans import clean
from tokentide.plans.aggregate import refresh_gold
from tokentide.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    WIDE_ROW_SETTINGS,
    create_scratch_dir,
    tuned,
)
from tokentide.schema.amendments import Amendments
from tokentide.schema.tables import BRONZE_SCHEMA
from tokentide.sources.day_table import DayTable
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id

_RECOVERED_SCHEMA = {
    "event_date": "date",
    "source_file": "string",
    "event_id": "string",
}
_DIFF_SCHEMA = {
    **_RECOVERED_SCHEMA,
    "is_recovered": "boolean",
    "is_completed": "boolean",
}


def backfill_schema(lake: Lake, change: Amendments) -> DataFrame:
    """Register an event schema change, apply it to all Bronze days and return the recovered events.

    Added fields and aliases are read from the unknown keys preserved in Bronze. Only partitions with
    changed rows are rewritten, and only those that gain a row or a value relevant to Gold are
    re-aggregated. Pending work is derived from the stored tables, so an interrupted backfill can be rerun.
    """
    lake, run_id = lake.amend(change), new_run_id()
    run = StageRun("backfill", run_id)
    diff_table = DayTable(lake.spark, create_scratch_dir(lake.spark), _DIFF_SCHEMA)

    def find_changed_days(events: DataFrame, days: Sequence[date]) -> list[date]:
        with tuned(lake.spark, WIDE_ROW_SETTINGS | SHUFFLE_CLEANUP_SETTINGS):
            diff_table.append(_diff_against_silver(lake, events, days))
            rejected_df = lake.rejects.read(days).select(*BRONZE_SCHEMA)
            recovered_days = collect_days(
                with_validation_errors(rejected_df, lake.amendments).filter(IS_VALID)
            )

        # Log all recoveries so far before writing Silver, so Gold is marked stale even if the job is interrupted.
        recoveries_by_day = (
            diff_table.read()
            .filter("is_recovered OR is_completed")
            .groupBy("event_date")
        )
        metrics = named_columns(
            metric="'recovered_rows'",
            label="'all'",
            metric_value="count_if(is_recovered)",
        )
        lake.runs.record(run, recoveries_by_day.agg(*metrics))
        return sorted({*diff_table.days(days), *recovered_days})

    clean.clean_days(
        lake, lake.bronze.days(), StageRun(clean.STAGE, run_id), find_changed_days
    )
    refresh_gold(lake)
    return diff_table.read().filter("is_recovered").select(*_RECOVERED_SCHEMA)


def _diff_against_silver(
    lake: Lake, valid_events: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the valid events on the given days that are missing from Silver or differ in the amended fields.

    Only missing events keep their ``source_file`` and ``event_id``; changed events only need their date.
    """
    added_fields = list(lake.amendments.added_fields)
    aliased_fields = sorted(
        set(lake.amendments.other_names.values()) - set(added_fields)
    )

    def select_comparison_columns(events: DataFrame, prefix: str) -> DataFrame:
        field_groups = {
            f"{prefix}_added": added_fields,
            f"{prefix}_supplied": aliased_fields,
        }
        structs = {
            name: f"struct({', '.join(['event_date', *fields])})"
            for name, fields in field_groups.items()
        }
        return events.select(*EVENT_KEY, "source_file", *named_columns(**structs))

    expected_df = select_comparison_columns(valid_events, "due")
    existing_df = select_comparison_columns(lake.silver.read(days), "held").drop(
        "source_file"
    )
    diff_flags = named_columns(
        is_recovered="held_added IS NULL",
        is_completed="NOT due_supplied <=> held_supplied",
    )
    id_columns = named_columns(
        **{
            name: only_if("held_added IS NULL", name)
            for name in ("source_file", "event_id")
        }
    )
    return (
        join_null_safe(expected_df, existing_df, EVENT_KEY, "left")
        .filter("NOT (due_added <=> held_added AND due_supplied <=> held_supplied)")
        .select("event_date", *id_columns, *diff_flags)
    )
