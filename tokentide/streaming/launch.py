"""Helpers to read and start streams with bounded micro-batches and disk-backed state in any Spark session."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tokentide import filesystem
from tokentide.functions.utc import day_of
from tokentide.runtime import tuned
from tokentide.schema.tables import TableSchema, to_ddl

MAX_LATENESS_DAYS = 3
BATCH_BYTES = 8 << 30

_STREAMING_CONF = {
    # State grows with users and conversations, so keep it in RocksDB on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits on the watermark, so state eviction can be deferred to the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# A mounted file system renames atomically and Hadoop already checksums it. Spark's defaults would
# add a second checksum file and spawn several processes for every checkpoint file.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    The checkpoint must be on shared storage. With ``every`` unset, the query processes all available data
    and stops, which suits a scheduled job. With an interval such as ``"1 minute"``, it keeps running.
    """

    checkpoint: str
    every: str | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: TableSchema, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first. Input beyond ``batch_bytes`` is deferred to later batches."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "recursiveFileLookup", "true"
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def filter_late_events(events: DataFrame) -> DataFrame:
    """Keep events whose partition date is 0 to 3 days after their event time, with a watermark that drops none of them.

    Partition dates must arrive in ascending order. Events timestamped after their partition date are
    excluded so that one device with clock skew cannot advance the watermark past valid events.
    """
    days_late = f"datediff(event_date, {day_of('event_timestamp')})"
    on_time_df = events.filter(f"{days_late} BETWEEN 0 AND {MAX_LATENESS_DAYS}")
    return on_time_df.withWatermark("event_timestamp", f"{MAX_LATENESS_DAYS + 1} days")


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    """Start a streaming query with the project's default Spark settings, unless the session overrides them."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    spark_conf = dict(_STREAMING_CONF)
    if filesystem.is_mounted(spark, config.checkpoint):
        spark_conf |= _MOUNTED_CHECKPOINT_CONF
    with tuned(spark, spark_conf):
        return (
            writer.option("checkpointLocation", config.checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_parquet_append(
    df: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Start appending to a Parquet table. The file sink's commit log provides exactly-once semantics."""
    return start_stream(
        df.sparkSession, df.writeStream.format("parquet").option("path", path), config
    )
