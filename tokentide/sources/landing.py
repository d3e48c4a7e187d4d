"""The landing zone written by producers: ``<root>/<YYYY-MM-DD>/<name>.json``, one event per file.

Executors list directories and read files using PyArrow. Spark's built-in readers collect every
path on the driver, and skip empty files and names that start with ``_`` or ``.``.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial
from io import BufferedReader
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tokentide import filesystem
from tokentide.operators.calendar import parse_days
from tokentide.operators.small_tables import create_literal_df
from tokentide.runtime import add_library_to_worker_path, get_shuffle_partitions, stored
from tokentide.schema.tables import LANDING_SCHEMA, LISTING_SCHEMA, TableSchema, to_ddl
from tokentide.sources.day_table import Days, DaySource, filter_days
from tokentide.sources.task_storage import resolve_filesystem

_BUNDLE = ".jsonl"
_ROWS_PER_BATCH = 10_000

# Small-file reads are dominated by storage latency, so run them concurrently.
_MAX_CONCURRENT_READS = 8


class _FileSplit(NamedTuple):
    """An input split: a whole file, or the lines of a JSONL bundle that start within a byte range."""

    name: str
    day: date
    start: int
    stop: int


@dataclass(frozen=True)
class LandingFolders:
    """Date directories of JSON files, including hidden files. Other directories are ignored.

    One file per event does not scale beyond a few million events a day. With ``bundles``, each line of
    a ``<name>.jsonl`` is treated as a separate file named ``<name>.jsonl/<byte offset>.json``.
    Each task buffers about ``read_bytes`` of content at a time, and larger bundles are split across tasks.
    """

    spark: SparkSession
    path: str
    bundles: bool = False
    read_bytes: int = 32 << 20

    def days(self, requested_days: Days = None) -> list[date]:
        """Return the days that have a directory, in ascending order."""
        return filter_days(
            parse_days(filesystem.list_child_names(self.spark, self.path)),
            requested_days,
        )

    def read(self, days: Days = None) -> DataFrame:
        """Read each file into one row. The listing is materialized so that retried tasks see the same files."""
        return (
            self.contents(stored(self.listing(days)))
            if self.days(days)
            else create_literal_df(self.spark, LANDING_SCHEMA)
        )

    def listing(self, days: Days = None) -> DataFrame:
        """List the name, date and size of every file, using one task per day."""
        landed_days = self.days(days)
        suffixes = (".json", _BUNDLE) if self.bundles else (".json",)
        day_index_df = self.spark.range(
            len(landed_days), numPartitions=max(len(landed_days), 1)
        )
        return _map_partitions(
            day_index_df,
            partial(_list_days, self._uri, landed_days, suffixes),
            LISTING_SCHEMA,
        )

    def contents(self, listing_df: DataFrame) -> DataFrame:
        """Read the files in a batch or streaming listing. Only file metadata is shuffled, never contents."""
        split_size = f"IF(endswith(source_file, '{_BUNDLE}'), {self.read_bytes}L, file_bytes + 1)"
        splits_df = (
            listing_df.selectExpr(
                "*", f"explode(sequence(0L, file_bytes, {split_size})) AS start"
            )
            .selectExpr(
                "source_file",
                "event_date",
                "start",
                f"least(start + {split_size}, file_bytes) AS stop",
            )
            .repartition(
                get_shuffle_partitions(self.spark), "source_file", "event_date", "start"
            )
        )
        files_df = _map_partitions(
            splits_df,
            partial(_read, self._uri, self.read_bytes),
            {**LANDING_SCHEMA, "file_content": "binary"},
        )
        return files_df.selectExpr(
            "source_file", "event_date", "CAST(file_content AS STRING) AS file_content"
        )

    @property
    def _uri(self) -> str:
        return filesystem.qualify_path(self.spark, self.path)


def list_landed_files(landing: DaySource, days: Days = None) -> DataFrame:
    """List the ``source_file`` and ``event_date`` of landed files. Only bundles require reading file contents."""
    can_use_listing = isinstance(landing, LandingFolders) and not landing.bundles
    return (landing.listing(days) if can_use_listing else landing.read(days)).select(
        "source_file", "event_date"
    )


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator], Iterable[Iterable]],
    schema: TableSchema,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows as tuples. Each group it yields becomes one Arrow record batch."""
    add_library_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(to_ddl(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            if columns := list(zip(*group)):
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, to_ddl(schema))


def _list_days(
    uri: str, days: list[date], suffixes: tuple[str, ...], numbers: Iterator[tuple]
) -> Iterator[tuple]:
    storage, root = resolve_filesystem(uri)
    for (day_index,) in numbers:
        entries = storage.get_file_info(FileSelector(f"{root}/{days[day_index]}"))
        files = (
            entry
            for entry in entries
            if entry.is_file and entry.base_name.endswith(suffixes)
        )
        yield from batched(
            ((file.base_name, days[day_index], file.size) for file in files),
            _ROWS_PER_BATCH,
        )


def _read(uri: str, most_bytes: int, stretches: Iterator[tuple]) -> Iterator[Iterable]:
    read = partial(_read_split, *resolve_filesystem(uri))
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        pending_splits, pending_bytes = [], 0
        for split in map(_FileSplit._make, stretches):
            pending_splits.append(split)
            pending_bytes += split.stop - split.start
            if pending_bytes >= most_bytes or len(pending_splits) == _ROWS_PER_BATCH:
                yield chain.from_iterable(pool.map(read, pending_splits))
                pending_splits, pending_bytes = [], 0
        yield chain.from_iterable(pool.map(read, pending_splits))


def _read_split(
    storage: FileSystem, root: str, stretch: _FileSplit
) -> list[tuple[str, date, bytes]]:
    name, day, start, stop = stretch
    with storage.open_input_file(f"{root}/{day}/{name}") as file:
        if not name.endswith(_BUNDLE):
            return [(name, day, file.read())]
        reader, lines = BufferedReader(file, 1 << 20), []
        offset = start and reader.seek(start - 1) + len(reader.readline())
        while offset < stop and (line := reader.readline()):
            if content := line.rstrip(b"\r\n"):
                lines.append((f"{name}/{offset:015d}.json", day, content))
            offset += len(line)
        return lines
