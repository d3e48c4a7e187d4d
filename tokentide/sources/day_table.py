"""Date-partitioned Parquet tables. Jobs read and overwrite whole daily partitions."""

import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tokentide import filesystem
from tokentide.functions.sql import named_columns, is_in
from tokentide.operators.joins import join_null_safe
from tokentide.operators.sieve import build_duplicate_key_filter
from tokentide.operators.small_tables import create_literal_df
from tokentide.runtime import (
    SMALL_SPLIT_SETTINGS,
    WIDE_ROW_SETTINGS,
    run_concurrently,
    tuned,
)
from tokentide.schema.events import EVENT_TYPES
from tokentide.schema.tables import TableSchema, to_ddl

Days = Collection[date] | None

_PLACEHOLDER = "placeholder.parquet"
_UNLISTED = "unlisted"

WRITE_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # Per-file overhead dominates small writes, so avoid coalescing their daily partitions into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    # Unlike Spark's default, this type has column statistics, which let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_TABLE_SETTINGS = {
    **WRITE_SETTINGS,
    **SMALL_SPLIT_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
}

# Write without a shuffle if that produces at most a few files per partition directory, plus full-size files.
_FILES_PER_FOLDER = 16
_TARGET_ROWS_PER_FILE = 50_000


class DaySource(Protocol):
    """A date-partitioned data source. In all methods, ``None`` selects all days."""

    def days(self, requested_days: Days = None) -> list[date]:
        """Return the stored days in ascending order."""

    def read(self, days: Days = None) -> DataFrame:
        """Read the given days. Missing partitions return no rows."""


def filter_days(stored_days: Collection[date], requested_days: Days) -> list[date]:
    """Return the stored days that were requested, in ascending order."""
    return sorted(
        stored_days
        if requested_days is None
        else set(stored_days) & set(requested_days)
    )


def get_read_settings(spark: SparkSession, path: str) -> Mapping[str, str]:
    """Return settings that favor listing mounted paths on the driver, which is much faster than a Spark job."""
    is_mounted = filesystem.is_mounted(spark, path)
    return (
        {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
        if is_mounted
        else {}
    )


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by ``event_date``, always read with its declared schema.

    A processed day with no rows contains one empty Parquet file, so a directory listing can distinguish
    "processed and empty" from "never processed". A day that was cleared without being rebuilt is
    "vacated": it contains only empty placeholder files and no longer counts as stored.

    Shuffled events take several times their storage size. When ``is_bulky`` is set, the table therefore
    checks the row distribution first and repartitions by day only if the data is small or fragmented.
    The check recomputes the DataFrame, so callers that know the distribution should pass ``in_place``
    to specify whether to write without a shuffle.
    """

    spark: SparkSession
    path: str
    layout: TableSchema
    sort_by: Sequence[str] = ()
    is_bulky: bool = field(default=False, kw_only=True)

    partition_by = ("event_date",)

    def days(self, requested_days: Days = None) -> list[date]:
        """Return the stored days in ascending order."""
        listed_days = filter_days(
            self._days_named(filesystem.list_child_names(self.spark, self.path)),
            requested_days,
        )
        return listed_days and sorted(
            set(listed_days) - set(self.vacated_days(listed_days))
        )

    def vacated_days(self, requested_days: Days = None) -> list[date]:
        """Return the days that were cleared and contain only placeholder files, in ascending order."""
        depth = len(self.partition_by)
        placeholders = filesystem.glob_paths(
            self.spark, f"{self.path}{'/*' * depth}/{_PLACEHOLDER}"
        )

        def has_only_placeholders(day: date) -> bool:
            files = filesystem.glob_paths(
                self.spark, f"{self.day_folder(day)}{'/*' * depth}.parquet"
            )
            return all(file.endswith(f"/{_PLACEHOLDER}") for file in files)

        candidate_days = self._days_named(
            {file.split("/")[-depth - 1] for file in placeholders}
        )
        return list(
            filter(has_only_placeholders, filter_days(candidate_days, requested_days))
        )

    def read(self, days: Days = None) -> DataFrame:
        """Read the given days without listing other partitions' data files. Missing columns are null."""
        partition_dirs = [self.day_folder(day) for day in self.days(days)]
        if not partition_dirs:
            return create_literal_df(self.spark, self.layout)
        with tuned(self.spark, get_read_settings(self.spark, self.path)):
            df = (
                self.spark.read.schema(to_ddl(self._stored_layout))
                .option("basePath", self.path)
                .parquet(*partition_dirs)
            )
        return self._from_stored(df).selectExpr(*self.layout)

    def replace(
        self,
        rows: DataFrame,
        days: Collection[date] = (),
        record_empty_days: bool = False,
        in_place: bool | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, along with those of ``days``.

        Spark's dynamic overwrite only replaces partitions that receive rows, so any remaining partitions
        of ``days`` are cleared afterwards. With ``record_empty_days``, those partitions and any
        of ``days`` that were never stored are marked as processed and empty instead.
        """
        existing_files = self._files(days)
        self._write(rows, "overwrite", {"partitionOverwriteMode": "dynamic"}, in_place)
        stale_files = existing_files and existing_files & self._files(days)
        empty_dirs = {f"{self.path}/{file.rpartition('/')[0]}" for file in stale_files}
        if record_empty_days:
            empty_dirs.update(map(self.day_folder, set(days) - set(self.days())))
        write = self._write_empty if record_empty_days else self._write_placeholder
        run_concurrently(
            self.spark, [partial(write, partition_dir) for partition_dir in empty_dirs]
        )

    def append(self, rows: DataFrame, in_place: bool | None = None) -> None:
        """Append ``rows`` as new files, leaving existing files unchanged.

        By default, appends share a staging directory, so a commit would also publish files left by
        a killed job. A unique attempt ID gives each append its own staging directory.
        """
        self._write(
            rows,
            "append",
            {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))},
            in_place,
        )

    def append_missing(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        days: Collection[date],
        existing_df: DataFrame | None = None,
        in_place: bool | None = None,
    ) -> None:
        """Idempotently append rows whose key does not already exist in their daily partition.

        Pass ``existing_df`` to avoid a table scan. It must contain only stored keys, including all that match ``rows``.
        """
        join_keys = [self.partition_by[0], *key_columns]
        existing_df = (self.read(days) if existing_df is None else existing_df).select(
            *join_keys
        )
        if self.is_bulky and self.days(days):
            key_filter = build_duplicate_key_filter(rows, join_keys, existing_df)
            anti_join = partial(
                join_null_safe,
                right=key_filter.caught(existing_df),
                keys=join_keys,
                how="left_anti",
            )
            in_place = self.fits_in_place(rows) if in_place is None else in_place
            self.append(
                (
                    rows
                    if key_filter.words.isEmpty()
                    else key_filter.settle(rows, anti_join, gather_by=join_keys[0])
                ),
                in_place,
            )
        else:
            self.append(
                join_null_safe(rows, existing_df, join_keys, "left_anti"), in_place
            )

    def fits_in_place(self, rows: DataFrame) -> bool:
        """Return whether ``rows``, or a filtered subset, should be written without a shuffle."""
        with tuned(rows.sparkSession, _TABLE_SETTINGS):
            return self.is_bulky and self._is_gathered(self._to_stored(rows))

    def day_folder(self, day: date) -> str:
        """Return the partition directory for ``day``."""
        return f"{self.path}/{self.partition_by[0]}={day.isoformat()}"

    def _days_named(self, dir_names: Collection[str]) -> list[date]:
        prefix = f"{self.partition_by[0]}="
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in dir_names
            if name.startswith(prefix)
        ]

    @property
    def _stored_layout(self) -> TableSchema:
        return self.layout

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        return rows

    def _from_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, keeping small partitions whole and splitting skewed ones across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def _is_gathered(self, df: DataFrame) -> bool:
        """Return whether ``df`` is large and its current partitioning would not produce too many files."""
        file_keys_df = df.select(
            *self.partition_by, *named_columns(task="spark_partition_id()")
        )
        row_counts_df = file_keys_df.groupBy(*file_keys_df.columns).agg(
            *named_columns(size="count(*)")
        )
        row_count, file_count, partition_count = row_counts_df.selectExpr(
            "coalesce(sum(size), 0)",
            "count(*)",
            f"size(collect_set(struct({', '.join(self.partition_by)})))",
        ).first()
        full_file_count = row_count // _TARGET_ROWS_PER_FILE
        return (
            full_file_count > 0
            and file_count <= full_file_count + _FILES_PER_FOLDER * partition_count
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        options: Mapping[str, str],
        in_place: bool | None,
    ) -> None:
        in_place = self.fits_in_place(rows) if in_place is None else in_place
        output_df = self._to_stored(rows.selectExpr(*self.layout))
        with tuned(rows.sparkSession, _TABLE_SETTINGS):
            if not in_place:
                output_df = self._distribute(output_df)
            writer = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            ).write
            writer.partitionBy(*self.partition_by).mode(mode).options(
                **options
            ).parquet(self.path)

    def _files(self, days: Collection[date]) -> set[str]:
        """Return the data file paths for ``days``, relative to the table root."""
        uris = self.read(days).inputFiles() if days and self.days(days) else []
        return {"/".join(uri.split("/")[-len(self.partition_by) - 1 :]) for uri in uris}

    def _write_empty(self, partition_dir: str) -> None:
        create_literal_df(self.spark, self._stored_layout).drop(
            *self.partition_by
        ).write.mode("overwrite").parquet(partition_dir)

    def _write_placeholder(self, partition_dir: str) -> None:
        self._write_empty(partition_dir)
        (file,) = filesystem.glob_paths(self.spark, f"{partition_dir}/*.parquet")
        filesystem.move_file_atomically(
            self.spark, file, f"{partition_dir}/{_PLACEHOLDER}"
        )


class MonthTable(DayTable):
    """A table partitioned by ``booked_month``, represented as the first day of the month."""

    partition_by = ("booked_month",)


class EventTypeTable(DayTable):
    """A date-partitioned table subpartitioned by ``event_type``.

    The event type is not yet validated, so it is unsafe as a partition value: it could be empty,
    too long or high-cardinality. Types outside the event model share one partition, and their
    original value is preserved in a separate column.
    """

    partition_by = ("event_date", "event_type")

    @property
    def _stored_layout(self) -> TableSchema:
        return {**self.layout, "unlisted_type": "string"}

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        is_known_type = is_in("event_type", EVENT_TYPES)
        return rows.selectExpr(
            "* EXCEPT (event_type)",
            f"IF({is_known_type}, NULL, event_type) AS unlisted_type",
            f"IF({is_known_type}, event_type, '{_UNLISTED}') AS event_type",
        )

    def _from_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "* EXCEPT (event_type)",
            f"IF(event_type = '{_UNLISTED}', unlisted_type, event_type) AS event_type",
        )
