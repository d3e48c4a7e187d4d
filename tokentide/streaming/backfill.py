"""Backfill a streaming job from historical data."""

from collections.abc import Callable
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokentide import filesystem
from tokentide.functions.sql import case_when
from tokentide.runtime import UNSORTED_WRITE_SETTINGS, tuned
from tokentide.sources.extracts import Extract
from tokentide.streaming.launch import BATCH_BYTES, read_parquet_stream

MIN_BACKFILL_BATCHES = 3

# A row's position within its day, in [0, 1). Each task produces few distinct values, limiting its files per day.
_HASH_FRACTION = (
    "pmod(xxhash64(spark_partition_id(), pmod(hash(*), 4)), 1048576) / 1048576"
)


def backfill(
    history: Extract,
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay ``history`` into ``input_dir`` in batches, oldest days first, running the job after each batch.

    ``start_query`` must start a query that stops once it has processed all available data. Each batch is at most
    about ``batch_bytes`` and is read as one micro-batch, so days arrive in order and state is evicted incrementally.
    A day at a batch boundary is split across both batches, as when a live stream stops partway through a day.
    """
    spark = history.spark
    row_counts = dict(sorted(history.read().groupBy("event_date").count().collect()))
    if not row_counts:
        return
    num_batches = max(
        MIN_BACKFILL_BATCHES,
        filesystem.get_size_bytes(spark, history.path) // batch_bytes + 1,
    )
    day_offsets = accumulate(row_counts.values(), initial=0)
    position = case_when(
        "event_date",
        {
            day: f"{offset} + lot * {row_counts[day]}"
            for day, offset in zip(row_counts, day_offsets)
        },
    )
    batched_df = (
        history.read()
        .selectExpr("*", f"{_HASH_FRACTION} AS lot")
        .selectExpr(
            *history.layout,
            f"lpad(int(({position}) * {num_batches} / {sum(row_counts.values())}), 9, '0') AS instalment",
        )
    )

    with filesystem.draft_folder(spark, input_dir) as staging_dir:
        with tuned(spark, UNSORTED_WRITE_SETTINGS):
            batched_df.write.partitionBy("instalment").parquet(
                f"{staging_dir}/prepared"
            )
        for name in filesystem.list_child_names(spark, f"{staging_dir}/prepared"):
            batch_dir = f"{input_dir}/{uuid4().hex}"
            filesystem.move_folder(spark, f"{staging_dir}/prepared/{name}", batch_dir)
            start_query(
                read_parquet_stream(
                    spark,
                    input_dir,
                    history.layout,
                    filesystem.get_size_bytes(spark, batch_dir),
                )
            ).awaitTermination()
