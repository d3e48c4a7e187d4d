"""Publishing: write Gold as one Parquet file per day and table, for a single-node dashboard."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokentide.functions.sql import literal, named_columns
from tokentide.layers.gold import GOLD_TABLES
from tokentide.operators.calendar import create_days_df
from tokentide.runtime import run_concurrently
from tokentide.schema.tables import GOLD_SCHEMAS
from tokentide.sources.day_files import DayFiles
from tokentide.sources.lake import Lake


def publish_gold(lake: Lake, path: str, target_date: date | None = None) -> list[date]:
    """Publish one or all Gold days as ``<path>/<day>/<table>.parquet`` in display order, and return the days.

    Empty tables are written as schema-only files, as are previously published days that are no longer in Gold.
    """
    target_days = None if target_date is None else [target_date]

    def publish_table(name: str) -> list[date]:
        table = lake.gold[name]
        files = DayFiles(lake.spark, path, name, GOLD_SCHEMAS[name])
        days = [*table.days(target_days), *files.days(table.vacated_days(target_days))]
        if days:
            sort_order = [
                F.desc_nulls_last(GOLD_TABLES[name].measure),
                *GOLD_TABLES[name].labels,
            ]
            files.publish(table.read(days), days, sort_order)
        return days

    return sorted(
        set().union(
            *run_concurrently(
                lake.spark, [partial(publish_table, name) for name in GOLD_TABLES]
            )
        )
    )


def read_published_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return each published row's position in its file, labels and sort value. An empty file appears as row 0."""

    def read_table(name: str) -> DataFrame:
        table = GOLD_TABLES[name]
        files = DayFiles(spark, path, name, GOLD_SCHEMAS[name])
        empty_days_df = create_days_df(
            spark, [day for day, footer in files.footers().items() if not footer.rows]
        )
        label, provider, *_ = *table.labels, "NULL", "NULL"
        output_columns = named_columns(
            table_name=literal(name),
            row_no="coalesce(row_no, 0)",
            label=f"string({label})",
            model_provider=f"string({provider})",
            sort_value=f"double({table.measure})",
        )
        return (
            files.read()
            .unionByName(empty_days_df, allowMissingColumns=True)
            .select("event_date", *output_columns)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(read_table, name) for name in GOLD_TABLES]),
    )
