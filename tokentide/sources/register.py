"""An append-only table with unique keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tokentide import filesystem
from tokentide.operators.small_tables import create_literal_df
from tokentide.schema.tables import TableSchema, to_ddl

_ROWS_PER_FILE = 1_000_000
_MOST_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that commits each append with one atomic rename, so readers and streams never see partial writes."""

    spark: SparkSession
    path: str
    layout: TableSchema
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Read all rows."""
        if not filesystem.list_child_names(self.spark, self.path):
            return create_literal_df(self.spark, self.layout)
        return self._read(self.path)

    def is_small(self) -> bool:
        """Return whether the table exists and is small enough to broadcast, avoiding a shuffle in joins."""
        return filesystem.exists(self.spark, self.path) and (
            filesystem.get_size_bytes(self.spark, self.path) <= _MOST_BROADCAST_BYTES
        )

    def lookup(self) -> DataFrame:
        """Read the table for a join, broadcasting it if small to avoid shuffling a large, wide DataFrame."""
        return self.read().hint("broadcast") if self.is_small() else self.read()

    def add(self, rows: DataFrame) -> None:
        """Append rows with new keys, dropping duplicates and rows with a null in any key column."""
        keys = list(self.key)
        new_df = (
            rows.dropna(subset=keys)
            .dropDuplicates(keys)
            .join(self.read(), keys, "left_anti")
            .select(*self.layout)
        )
        with filesystem.draft_folder(self.spark, self.path) as staging_dir:
            new_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
                f"{staging_dir}/new"
            )
            if not self._read(f"{staging_dir}/new").isEmpty():
                filesystem.move_folder(
                    self.spark, f"{staging_dir}/new", f"{self.path}/{uuid4().hex}"
                )

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this table."""
        return rows.join(self.lookup(), list(self.key), "left_anti")

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.layout))
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
