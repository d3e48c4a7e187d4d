"""Audit column coverage across a table's date partitions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.operators.small_tables import create_literal_df
from tokentide.runtime import run_concurrently
from tokentide.sources.day_table import DayTable


def column_coverage(table: DayTable) -> DataFrame:
    """Report whether each declared column exists in each date partition's files, with its non-null count.

    Partitions written by older loads can lack columns. All partitions are read with the declared
    schema, so a missing column looks the same as an all-null one; only the Parquet footers
    distinguish them.
    """
    spark, days = table.spark, table.days()

    def read_stored_columns(day: date) -> str:
        return ",".join(
            spark.read.option("mergeSchema", "true")
            .parquet(table.day_folder(day))
            .columns
        )

    stored_columns = run_concurrently(
        spark, [partial(read_stored_columns, day) for day in days]
    )
    columns_by_day = create_literal_df(
        spark,
        {"event_date": "date", "stored_columns": "string"},
        list(zip(days, stored_columns)),
    )
    non_null_counts = ", ".join(
        f"'{name}', count({name})" for name in table.layout if name != "event_date"
    )
    return (
        table.read(days)
        .groupBy("event_date")
        .agg(*named_columns(row_count="count(*)", filled=f"map({non_null_counts})"))
        .join(columns_by_day, "event_date")
        .selectExpr("*", "explode(filled) AS (column_name, non_null_count)")
        .selectExpr(
            "event_date",
            "column_name",
            "find_in_set(column_name, stored_columns) > 0 AS was_stored",
            "row_count",
            "non_null_count",
        )
    )
