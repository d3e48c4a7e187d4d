"""Flat Parquet extracts: a layer exported as one unpartitioned table, with ``event_date`` as a regular column."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.functions.sql import is_in
from tokentide.operators.calendar import collect_days
from tokentide.schema import tables
from tokentide.schema.legacy import LEGACY_EVENTS_SCHEMA
from tokentide.sources.day_table import Days

EXTRACT_SCHEMAS = {
    "landing_files": tables.LANDING_SCHEMA,
    "bronze_events": tables.BRONZE_SCHEMA,
    "silver_events": tables.SILVER_SCHEMA,
    "quarantine_files": tables.QUARANTINE_SCHEMA,
    "legacy_events": LEGACY_EVENTS_SCHEMA,
    "model_prices": tables.MODEL_PRICES_SCHEMA,
}


@dataclass(frozen=True)
class Extract:
    """A read-only layer in one Parquet file or directory. Missing columns are read as null."""

    spark: SparkSession
    path: str
    layout: tables.TableSchema

    def days(self, requested_days: Days = None) -> list[date]:
        """Return the days that have rows, in ascending order."""
        return collect_days(self.read(requested_days))

    def read(self, days: Days = None) -> DataFrame:
        """Read the rows for the given days."""
        df = self.spark.read.schema(tables.to_ddl(self.layout)).parquet(self.path)
        return df if days is None else df.filter(is_in("event_date", days))

    def narrowed(self, columns: Iterable[str]) -> "Extract":
        """Return a copy of this extract that reads only ``columns``."""
        return replace(self, layout={name: self.layout[name] for name in columns})


def open_extract(spark: SparkSession, data_dir: str, name: str) -> Extract:
    """Open the extract at ``<data_dir>/<name>.parquet``."""
    return Extract(spark, f"{data_dir}/{name}.parquet", EXTRACT_SCHEMAS[name])


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows from the extract at ``<data_dir>/<name>.parquet``."""
    return open_extract(spark, data_dir, name).read()


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cleaned events from the Silver extract in ``data_dir``."""
    return read_extract(spark, data_dir, "silver_events")
