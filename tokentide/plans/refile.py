"""Repartitioning: copy Silver to a table partitioned by event-time date instead of arrival date."""

from pyspark.sql import DataFrame

from tokentide import filesystem
from tokentide.functions.utc import day_of
from tokentide.schema.tables import SILVER_SCHEMA, to_ddl
from tokentide.sources.day_table import DayTable

REFILED_SCHEMA = {**SILVER_SCHEMA, "folder_date": "date", "days_moved": "int"}


def with_derived_date(events: DataFrame) -> DataFrame:
    """Derive ``event_date`` from the timestamp, if present, keeping the original date as ``folder_date``.

    ``days_moved`` is positive for late-arriving events and negative when the producer's clock runs ahead.
    """
    return (
        events.drop("folder_date", "days_moved")
        .withColumnRenamed("event_date", "folder_date")
        .selectExpr(
            "*", f"coalesce({day_of('event_timestamp')}, folder_date) AS event_date"
        )
        .selectExpr("*", "datediff(folder_date, event_date) AS days_moved")
    )


def refile(events: DataFrame, path: str) -> DataFrame:
    """Write ``events`` to a new table at ``path``, partitioned by event-time date, and return it.

    Each output partition draws on many source partitions, so it cannot be overwritten from a subset of them. An unset
    clock can produce a year outside Python's date range, so only Spark parses the partition directory names.
    """
    spark = events.sparkSession
    if filesystem.list_child_names(spark, path):
        raise FileExistsError(f"{path} already holds a table.")
    DayTable(spark, path, REFILED_SCHEMA, sort_by=["event_timestamp"]).append(
        with_derived_date(events)
    )
    return (
        spark.read.schema(to_ddl(REFILED_SCHEMA)).parquet(path).select(*REFILED_SCHEMA)
    )
