"""Aggregation: build the daily partitions of the six Gold tables from Silver."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from tokentide.functions.exact import total
from tokentide.functions.sql import literal, literal_list, named_columns, is_in, only_if
from tokentide.layers.gold import SUBTOTAL_BASED_TABLES, GOLD_TABLES, compute_subtotals
from tokentide.operators.calendar import create_days_df, collect_days
from tokentide.runtime import run_concurrently, stored
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id

STAGE = "aggregate"

# Jobs that modify Silver in place log these metrics before writing.
_CHANGE_COUNTERS = ("added_rows", "removed_rows", "recovered_rows")


def aggregate(
    lake: Lake, target_date: date | None = None, run_id: str | None = None
) -> DataFrame:
    """Overwrite Gold for one or all Silver days and return the run metrics."""
    run = StageRun(STAGE, run_id or new_run_id(), target_date)
    return aggregate_days(lake, lake.silver.days(run.target_days), run)


def aggregate_days(lake: Lake, days: Sequence[date], run: StageRun) -> DataFrame:
    """Overwrite the given Gold partitions and log the row count and control total written to each table."""
    if not days:
        return lake.runs.stage_record(run.run_id, run.stage)
    write_gold(lake, days)
    return lake.runs.record(run, count_stored(lake, days))


def refresh_gold(lake: Lake) -> list[date]:
    """Re-aggregate and return the days left stale by merges, replays, removals or backfills."""
    timestamp_aggs = named_columns(
        changed_at=f"max({only_if(is_in('metric', _CHANGE_COUNTERS), 'started_at')})",
        built_at=f"max({only_if(is_in('stage', [STAGE]), 'started_at')})",
    )
    history = lake.runs.history().groupBy("event_date").agg(*timestamp_aggs)
    days = lake.silver.days(
        collect_days(history.filter("changed_at >= coalesce(built_at, changed_at)"))
    )
    aggregate_days(lake, days, StageRun(STAGE, new_run_id()))
    return days


def write_gold(
    lake: Lake, days: Sequence[date], table_names: Iterable[str] = GOLD_TABLES
) -> None:
    """Overwrite the given days in the named tables (all by default). Subtotal-based tables share one Silver scan."""
    names = list(table_names)
    events = lake.silver.read(days)
    shared_df = (
        stored(compute_subtotals(events))
        if len(SUBTOTAL_BASED_TABLES.intersection(names)) > 1
        else events
    )

    def write_table(name: str) -> None:
        table = GOLD_TABLES[name]
        source_df = shared_df if name in SUBTOTAL_BASED_TABLES else events
        if table.has_row_every_day:
            source_df = source_df.unionByName(
                create_days_df(lake.spark, days), allowMissingColumns=True
            )
        lake.gold[name].replace(table.build(source_df), days, record_empty_days=True)

    run_concurrently(lake.spark, [partial(write_table, name) for name in names])


def gold_counts(record: DataFrame) -> DataFrame:
    """Pivot an aggregation run's metrics to one row per day and table."""
    metrics = {
        metric: f"max(IF(metric = '{metric}', metric_value, NULL))"
        for metric in ("row_count", "control_total")
    }
    return (
        record.withColumnRenamed("label", "table_name")
        .groupBy("event_date", "table_name")
        .agg(*named_columns(**metrics))
    )


def count_stored(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Compute the ``row_count`` and ``control_total`` metrics for each Gold table and day."""

    def read_control_values(name: str) -> DataFrame:
        control_column = GOLD_TABLES[name].control_column
        return (
            lake.gold[name]
            .read(days)
            .selectExpr("event_date", literal(name), "1", control_column)
        )

    zero_counts = create_days_df(lake.spark, days).selectExpr(
        "event_date",
        f"explode(array({literal_list(GOLD_TABLES)})) AS label",
        "0 AS stored",
        "0L AS control",
    )
    table_dfs = run_concurrently(
        lake.spark, [partial(read_control_values, name) for name in GOLD_TABLES]
    )
    return (
        reduce(DataFrame.union, table_dfs, zero_counts)
        .groupBy("event_date", "label")
        .agg(*named_columns(row_count=total("stored"), control_total=total("control")))
        .unpivot(["event_date", "label"], None, "metric", "metric_value")
    )
