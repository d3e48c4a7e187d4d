"""A keyed Parquet table that supports streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tokentide import filesystem
from tokentide.operators.dedup import first_per_key
from tokentide.operators.small_tables import create_literal_df
from tokentide.schema.tables import TableSchema, to_ddl
from tokentide.streaming.launch import StreamConfig, start_stream


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored in a ring buffer of directories. Reads return the latest row per key.

    Each micro-batch writes its changed rows to one directory, so write cost scales with the changes
    rather than the table size, and a replayed batch just overwrites its own directory. Every
    ``compact_every`` batches the whole table is compacted, superseding all older directories before
    they are reused. Versions are ordered by batch ID, so a table must always be used with the same checkpoint.
    """

    spark: SparkSession
    path: str
    layout: TableSchema
    keys: Sequence[str]
    compact_every: int = 20

    def follow(self, aggregated_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start upserting the updated rows from each micro-batch of a streaming aggregation."""
        return start_stream(
            self.spark,
            aggregated_df.writeStream.outputMode("update").foreachBatch(self.upsert),
            config,
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Batch IDs must be consecutive, as in a stream."""
        slot_path = f"{self.path}/slot-{batch_id % (self.compact_every + 1)}"
        versions_df = batch_df.selectExpr(*self.layout, f"{batch_id}L AS batch_id")
        if batch_id and batch_id % self.compact_every == 0:
            existing_df = self._versions(
                [path for path in self._finished_folders() if path != slot_path]
            )
            versions_df = self._newest(versions_df.union(existing_df))
        versions_df.write.mode("overwrite").parquet(slot_path)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions(self._finished_folders())).drop("batch_id")

    def _finished_folders(self) -> list[str]:
        paths = (
            f"{self.path}/{name}"
            for name in filesystem.list_child_names(self.spark, self.path)
        )
        return [
            path for path in paths if filesystem.exists(self.spark, f"{path}/_SUCCESS")
        ]

    def _versions(self, paths: Sequence[str]) -> DataFrame:
        schema = {**self.layout, "batch_id": "bigint"}
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else create_literal_df(self.spark, schema)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, ["batch_id DESC"])
