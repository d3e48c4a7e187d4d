"""A two-level index from URLs to the byte ranges of their captures.

Lines of ``<url key> <JSON>`` are globally sorted and compressed in blocks. A sparse block index in each
file's footer has one entry per block. A lookup binary-searches the block index, range-reads the candidate
blocks, and binary-searches those. Only each file's min and max keys are sent to every task.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide import filesystem
from tokentide.functions.sql import literal, named_columns
from tokentide.llm.archive.members import GzipMemberWriter, member_reader
from tokentide.llm.arrays.batches import map_batches
from tokentide.runtime import materialize_parquet

CAPTURE_SCHEMA = "file STRING, offset BIGINT, length BIGINT"
BLOCK_LINES = 1000

# Scheme, user, "www." and default port are dropped; the groups are host, non-default port, and path with query.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::80\b|:443\b|([^/?#]*))/?([^#]*)"


class KeyRange(NamedTuple):
    """A key range and the location of its gzip member, which is either a block of lines or a block index."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


def url_key(url: str) -> str:
    """Return SQL for a URL's SURT-style sort key, which reverses the host so a domain's pages sort together.

    ``https://www.News.example.org/a?b#c`` becomes ``org,example,news)/a?b``. Null is treated as an empty URL.
    """
    normalized = (
        f"regexp_replace(lower(coalesce({url}, '')), {literal(r'[\x00-\x20]')}, '%20')"
    )
    host, port, path = (
        f"regexp_extract({normalized}, {literal(_URL_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    return (
        f"concat(array_join(reverse(split({host}, '[.]')), ','), {port}, ')/', {path})"
    )


def write_index(
    captures: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of rows with ``url_key`` and the ``CAPTURE_SCHEMA`` columns.

    Rows are range-partitioned on the whole index line, so one key can span many tasks.
    """
    blocks_uri = filesystem.qualify_path(captures.sparkSession, f"{index_dir}/blocks")

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        with GzipMemberWriter(blocks_uri, ".cdxj.gz") as writer:
            block_index = [
                KeyRange(
                    _extract_key(block[0]),
                    _extract_key(block[-1]),
                    writer.name,
                    *writer.append("".join(block).encode()),
                )
                for block in batched(lines, block_lines)
            ]
            if block_index:
                byte_range = writer.append(json.dumps(block_index).encode())
                yield zip(
                    KeyRange(
                        block_index[0].first_key,
                        block_index[-1].last_key,
                        writer.name,
                        *byte_range,
                    )
                )

    lines = captures.select(
        *named_columns(
            line=r"concat(url_key, ' ', to_json(struct(file, offset, length)), '\n')"
        )
    )
    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    materialize_parquet(
        map_batches(
            sorted_lines,
            write_file,
            f"first_key STRING, last_key STRING, {CAPTURE_SCHEMA}",
        ),
        f"{index_dir}/files",
    )


def search_index(prefixes: DataFrame, index_dir: str) -> DataFrame:
    """Return the ``CAPTURE_SCHEMA`` columns for every index line that starts with a ``prefix``.

    To match a key exactly, append a space to it. Blocks are repartitioned between the two lookup
    levels, so a prefix with many captures is read by many tasks.
    """
    spark = prefixes.sparkSession
    blocks_uri = filesystem.qualify_path(spark, f"{index_dir}/blocks")
    file_ranges = sorted(
        KeyRange(*row) for row in spark.read.parquet(f"{index_dir}/files").collect()
    )

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        with member_reader(blocks_uri) as read:

            @lru_cache(maxsize=2)
            def read_block_index(file_range: KeyRange) -> list[KeyRange]:
                return [
                    KeyRange(*entry)
                    for entry in json.loads(
                        read(file_range.file, file_range.offset, file_range.length)
                    )
                ]

            matches = (
                (prefix, block.file, block.offset, block.length)
                for batch in batches
                for prefix in batch["prefix"].to_pylist()
                for file_range in _find_overlapping_ranges(file_ranges, prefix)
                for block in _find_overlapping_ranges(
                    read_block_index(file_range), prefix
                )
            )
            yield from (zip(*rows) for rows in batched(matches, 10_000))

    def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        with member_reader(blocks_uri) as read:
            read_block_lines = lru_cache(maxsize=1)(
                lambda *block: read(*block).decode().split("\n")[:-1]
            )
            matches = (
                line
                for batch in batches
                for prefix, *block in zip(*batch.to_pydict().values())
                for line in _find_lines_with_prefix(read_block_lines(*block), prefix)
            )
            yield from zip(batched(matches, 10_000))

    sorted_prefixes = (
        prefixes.select("prefix")
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks = map_batches(
        sorted_prefixes, find_blocks, f"prefix STRING, {CAPTURE_SCHEMA}"
    )
    sorted_blocks = blocks.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    capture = F.from_json(
        F.expr("substring(line, instr(line, ' ') + 1)"), CAPTURE_SCHEMA
    )
    return (
        map_batches(sorted_blocks, find_lines, "line STRING")
        .select(capture.alias("capture"))
        .select("capture.*")
    )


def _extract_key(line: str) -> str:
    """Return the key with its trailing space, so it compares against a prefix the same way the full line does."""
    return line[: line.index(" ") + 1]


def _prefix_upper_bound(prefix: str) -> str:
    """Return the exclusive upper bound for strings that start with ``prefix``."""
    return prefix[:-1] + chr(ord(prefix[-1]) + 1)


def _find_overlapping_ranges(
    key_ranges: Sequence[KeyRange], prefix: str
) -> Sequence[KeyRange]:
    start = bisect_left(key_ranges, prefix, key=attrgetter("last_key"))
    return key_ranges[
        start : bisect_right(
            key_ranges, _prefix_upper_bound(prefix), start, key=attrgetter("first_key")
        )
    ]


def _find_lines_with_prefix(lines: Sequence[str], prefix: str) -> Sequence[str]:
    return lines[
        bisect_left(lines, prefix) : bisect_left(lines, _prefix_upper_bound(prefix))
    ]
