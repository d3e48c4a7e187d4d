"""Import daily Silver and Gold files from a legacy single-node store whose landing files no longer exist."""

from functools import partial

from pyspark.sql import DataFrame

from tokentide.functions.exact import total
from tokentide.functions.sql import literal, named_columns
from tokentide.operators.small_tables import create_literal_df
from tokentide.plans.admission import admit_additions
from tokentide.plans.aggregate import count_stored, gold_counts, write_gold
from tokentide.plans.removal import enforce_removals
from tokentide.runtime import run_concurrently
from tokentide.schema.events import FIELD_TYPES
from tokentide.sources.day_files import DayFiles
from tokentide.sources.day_table import DayTable
from tokentide.sources.lake import Lake

_EVENTS = "events"


class ImportMismatchError(RuntimeError):
    """Raised when an imported table's row count does not match the legacy files."""


def import_store(lake: Lake, old_silver_root: str, old_gold_root: str) -> DataFrame:
    """Import a legacy store, backfill missing Gold partitions, and return a summary per day and table.

    The legacy store holds ``<day>/events.parquet`` and ``<day>/<table>.parquet`` files and is never modified.
    Rows are cast to the declared types without validation or deduplication. Whole daily partitions are
    overwritten, so the import is safe to rerun; merges and removals made since an earlier import are preserved.
    """
    lake = lake.current()
    tables = {_EVENTS: lake.silver, **lake.gold}
    legacy_files = {
        name: DayFiles(
            lake.spark,
            old_silver_root if name == _EVENTS else old_gold_root,
            name,
            table.layout,
        )
        for name, table in tables.items()
    }
    run_concurrently(
        lake.spark,
        [
            partial(_copy_and_verify, legacy_files[name], table)
            for name, table in tables.items()
        ],
    )

    imported_days = {name: set(files.days()) for name, files in legacy_files.items()}
    days_with_additions = lake.additions.days(imported_days[_EVENTS])
    admit_additions(lake, days_with_additions)
    days_to_build = {
        name: sorted(
            imported_days[_EVENTS]
            .difference(imported_days[name])
            .union(days_with_additions)
        )
        for name in lake.gold
    }
    run_concurrently(
        lake.spark,
        [
            partial(write_gold, lake, days, [name])
            for name, days in days_to_build.items()
            if days
        ],
    )
    if not lake.removed_users.read().isEmpty():
        enforce_removals(lake)

    days = sorted(set().union(*imported_days.values()))
    origins = [
        (
            day,
            name,
            (
                "built"
                if day in days_to_build.get(name, ())
                else "imported" if day in imported_days[name] else "absent"
            ),
        )
        for day in days
        for name in tables
    ]
    counts_df = gold_counts(count_stored(lake, days)).unionByName(
        _count_events(lake.silver.read(days)), allowMissingColumns=True
    )
    return (
        create_literal_df(
            lake.spark,
            {"event_date": "date", "table_name": "string", "origin": "string"},
            origins,
        )
        .join(counts_df, ["event_date", "table_name"], "left")
        .fillna(0, ["row_count", "control_total"])
    )


def _copy_and_verify(files: DayFiles, table: DayTable) -> None:
    expected_counts = {day: footer.rows for day, footer in files.footers().items()}
    if expected_counts:
        table.replace(
            files.read(expected_counts), expected_counts, record_empty_days=True
        )
        actual_counts = dict(
            table.read(expected_counts).groupBy("event_date").count().collect()
        )
        if mismatched_days := [
            str(day)
            for day, count in expected_counts.items()
            if actual_counts.get(day, 0) != count
        ]:
            raise ImportMismatchError(
                f"{files.name} differs from the old files on {', '.join(mismatched_days)}."
            )


def _count_events(events_df: DataFrame) -> DataFrame:
    """Return Silver's daily row count, control total (number of non-null values) and latest event timestamp."""
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in FIELD_TYPES)
    agg_exprs = named_columns(
        row_count="count(*)",
        control_total=total(non_null_count),
        last_event_at="max(event_timestamp)",
    )
    return events_df.groupBy("event_date").agg(
        *named_columns(table_name=literal(_EVENTS)), *agg_exprs
    )
