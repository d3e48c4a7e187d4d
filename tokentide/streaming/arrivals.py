"""Streaming source for the landing zone.

Spark's file source skips empty files and names that start with ``_`` or ``.``, and tracks every
path on the driver. Here, executors write directory listings to a file log, which the stream reads instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokentide.schema.tables import LISTING_SCHEMA
from tokentide.sources.day_table import Days
from tokentide.sources.landing import LandingFolders
from tokentide.sources.register import AppendOnlyTable
from tokentide.streaming.launch import StreamConfig, start_stream, read_parquet_stream


@dataclass(frozen=True)
class LandedFileLog:
    """A log at ``path`` of files discovered in the landing zone. Files must be written atomically and be immutable."""

    landing: LandingFolders
    path: str

    def update(self, days: Days = None) -> None:
        """Append newly discovered files for the given days to the log."""
        file_log = AppendOnlyTable(
            self.landing.spark,
            self.path,
            LISTING_SCHEMA,
            key=["source_file", "event_date"],
        )
        file_log.add(self.landing.listing(days))

    def watch(self, config: StreamConfig) -> StreamingQuery:
        """Start a query that polls for new files, keeping the log current for a long-running stream."""
        trigger_df = (
            self.landing.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return start_stream(
            self.landing.spark,
            trigger_df.writeStream.foreachBatch(lambda *_: self.update()),
            config,
        )

    def stream(self, log_bytes_per_batch: int = 256 << 20) -> DataFrame:
        """Stream existing files and any logged later, reading ``log_bytes_per_batch`` of the log per micro-batch."""
        self.update()
        return self.landing.contents(
            read_parquet_stream(
                self.landing.spark, self.path, LISTING_SCHEMA, log_bytes_per_batch
            )
        )
