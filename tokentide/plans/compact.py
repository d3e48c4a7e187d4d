"""Compaction: a day's many tiny landing files are packed into a few large archive files."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.sql import case_when, named_columns
from tokentide.layers.bronze import filter_json_files
from tokentide.operators.calendar import collect_days
from tokentide.runtime import cached
from tokentide.schema.tables import LANDING_SCHEMA, TableSchema
from tokentide.sources.day_table import DaySource, DayTable


class ArchiveMismatchError(RuntimeError):
    """The archive as read back is not what was landed."""


@dataclass(frozen=True)
class LandingArchive(DayTable):
    """Landed files, one per row, in Parquet files of about ``file_bytes`` of content at most.

    It can stand in for the landing zone of a lake, and is far cheaper to list and read.
    """

    layout: TableSchema = field(default_factory=LANDING_SCHEMA.copy)
    sort_by: Sequence[str] = ("source_file",)
    file_bytes: int = 256 << 20

    def _distribute(self, stored: DataFrame) -> DataFrame:
        """Give each day as many tasks of its own as it needs files, and deal its rows out by name."""
        sizes = (
            stored.groupBy("event_date")
            .agg(*named_columns(size="sum(octet_length(file_content))"))
            .collect()
        )
        tasks, task_of_row = 0, {}
        for day, size in sorted(sizes):
            files = size // self.file_bytes + 1
            task_of_row[day] = f"{tasks} + pmod(hash(source_file), {files})"
            tasks += files
        return (
            stored.repartitionById(tasks, F.expr(case_when("event_date", task_of_row)))
            if tasks
            else stored
        )


def compact_landing(
    landing: DaySource, archive: LandingArchive, target_date: date | None = None
) -> DataFrame:
    """Replace one day of the archive, or all landed days, verify them and return their contents.

    Broken and empty files are archived like any other. The landing zone is only read, and only once.
    """
    days = landing.days(None if target_date is None else [target_date])
    if days:
        with cached(filter_json_files(landing.read(days))) as files:
            archive.replace(files, days)
            verify_archive(files, archive.read(days))
    return archive.read(days).selectExpr(
        "event_date",
        "source_file",
        "file_content",
        "bigint(octet_length(file_content)) AS content_bytes",
        "substring_index(input_file_name(), '/', -2) AS archive_file",
    )


def verify_archive(landed: DataFrame, archived: DataFrame) -> None:
    """Raise unless every day has the same files, bytes and checksum on both sides."""
    sides = landed.selectExpr(*LANDING_SCHEMA, "1 AS side").union(
        archived.selectExpr(*LANDING_SCHEMA, "-1")
    )
    differences = sides.groupBy("event_date").agg(
        *named_columns(
            files="sum(side)",
            bytes="sum(side * octet_length(file_content))",
            checksum="bit_xor(xxhash64(source_file, file_content))",
        )
    )
    if days := collect_days(
        differences.filter("files != 0 OR bytes != 0 OR checksum != 0")
    ):
        raise ArchiveMismatchError(
            f"The archive differs from the landed files on {', '.join(map(str, days))}."
        )
