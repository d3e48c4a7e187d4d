"""Streaming sessionization of each user's events into activity bursts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tokentide import filesystem
from tokentide.functions import events as event
from tokentide.functions import utc
from tokentide.functions.exact import micros_to_usd, total
from tokentide.functions.sql import literal, named_columns
from tokentide.operators.runs import sessionize
from tokentide.operators.small_tables import create_literal_df
from tokentide.runtime import cached
from tokentide.schema.tables import to_ddl
from tokentide.streaming.launch import (
    MAX_LATENESS_DAYS,
    StreamConfig,
    start_stream,
    filter_late_events,
)

GAP_SECONDS = 1_800

# The Silver columns that the job reads.
BURSTS_INPUT_COLUMNS = (
    "event_type",
    "event_timestamp",
    "event_date",
    "estimated_cost_usd",
    "user_id",
)

_BURSTS_SCHEMA = {
    "user_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "event_count": "bigint",
    "prompts": "bigint",
    "cost_micros": "double",
    "last_filed": "date",
}
_MERGE_AGGREGATES = {
    "started_at": "min(started_at)",
    "ended_at": "max(ended_at)",
    "event_count": "sum(event_count)",
    "prompts": total("prompts"),
    "cost_micros": total("cost_micros"),
    "last_filed": "max(last_filed)",
}


@dataclass(frozen=True)
class BurstTable:
    """A Parquet table of bursts. Each micro-batch adds a directory of finalized bursts and rewrites the open ones.

    Open bursts alternate between two directories and finalized bursts are written last, so a partially written
    batch is invisible to readers and safe to retry. A table must always be used with the same checkpoint.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all bursts as of the last committed batch. Bursts flagged ``is_open`` can still grow or merge."""
        success_markers = filesystem.glob_paths(
            self.spark, f"{self.path}/final/*/_SUCCESS"
        )
        batch_ids = [int(path.split("/")[-2]) for path in success_markers]
        final_df = self._read(
            [self._final(batch_id) for batch_id in batch_ids]
        ).selectExpr("*", "false AS is_open")
        open_df = self._open_after(max(batch_ids, default=-1)).selectExpr("*", "true")
        cost_expr = f"{micros_to_usd('cost_micros')} AS cost_usd"
        return final_df.union(open_df).selectExpr(
            "* EXCEPT (cost_micros, last_filed, is_open)", cost_expr, "is_open"
        )

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of events into the open bursts. Batch IDs must be consecutive from 0, as in a stream.

        Events in the same ``GAP_SECONDS`` time bucket always belong to the same burst. They are pre-aggregated
        before the shuffle, so only one row per user and bucket is sorted, even for very active users.
        """
        event_columns = named_columns(
            period=utc.period_number("event_timestamp", GAP_SECONDS),
            started_at="event_timestamp",
            ended_at="event_timestamp",
            event_count="1",
            prompts=f"int({event.IS_PROMPT})",
            cost_micros=event.COST_MICROS,
            last_filed="event_date",
        )
        periods_df = (
            events.select("user_id", *event_columns)
            .groupBy("user_id", "period")
            .agg(*named_columns(**_MERGE_AGGREGATES))
        )
        intervals_df = periods_df.drop("period").unionByName(
            self._open_after(batch_id - 1)
        )
        sessionized_df = sessionize(
            intervals_df, ["user_id"], "started_at", "ended_at", GAP_SECONDS
        )
        with cached(
            sessionized_df.groupBy("user_id", "run_no")
            .agg(*named_columns(**_MERGE_AGGREGATES))
            .drop("run_no")
        ) as bursts_df:
            (max_event_date,) = bursts_df.selectExpr("max(last_filed)").first()
            watermark_expr = utc.start_of_day(
                f"date({literal(max_event_date)}) - {MAX_LATENESS_DAYS}"
            )
            is_final = f"{utc.micros_between('ended_at', watermark_expr)} > {GAP_SECONDS * utc.MICROS_PER_SECOND}"
            bursts_df.filter(f"NOT {is_final}").write.mode("overwrite").parquet(
                self._open(batch_id)
            )
            bursts_df.filter(is_final).write.mode("overwrite").parquet(
                self._final(batch_id)
            )

    def _final(self, batch_id: int) -> str:
        return f"{self.path}/final/{batch_id}"

    def _open(self, batch_id: int) -> str:
        return f"{self.path}/open/{batch_id % 2}"

    def _open_after(self, batch_id: int) -> DataFrame:
        return self._read([self._open(batch_id)] if batch_id >= 0 else [])

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(_BURSTS_SCHEMA)).parquet(*paths)
            if paths
            else create_literal_df(self.spark, _BURSTS_SCHEMA)
        )


def start_activity_bursts(
    events: DataFrame, table: BurstTable, progress: StreamConfig
) -> StreamingQuery:
    """Sessionize each user's events into bursts separated by more than 30 minutes of inactivity."""
    return start_stream(
        table.spark,
        filter_late_events(events).writeStream.foreachBatch(table.absorb),
        progress,
    )
