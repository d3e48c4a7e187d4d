"""Tables in single-machine format: ``<root>/<YYYY-MM-DD>/<name>.parquet``, with dates and timestamps as strings."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from tokentide import filesystem
from tokentide.functions.text_forms import parse_as_type
from tokentide.functions.utc import iso_text
from tokentide.operators.calendar import parse_days
from tokentide.operators.small_tables import create_literal_df
from tokentide.runtime import tuned
from tokentide.schema.tables import TableSchema
from tokentide.sources.day_table import (
    WRITE_SETTINGS,
    Days,
    filter_days,
    get_read_settings,
)


@dataclass(frozen=True)
class DayFiles:
    """A table with one file per day. Schemas may differ between files; the date comes from the directory name."""

    spark: SparkSession
    root: str
    name: str
    layout: TableSchema

    def days(self, requested_days: Days = None) -> list[date]:
        """Return the days that have a file, in ascending order."""
        files = filesystem.glob_paths(self.spark, f"{self.root}/*/{self.name}.parquet")
        return filter_days(
            parse_days(file.split("/")[-2] for file in files), requested_days
        )

    def footers(self, days: Days = None) -> dict[date, filesystem.ParquetFooter]:
        """Read the Parquet footer (schema and row count) of each day's file."""
        return {
            day: filesystem.read_parquet_footer(self.spark, self._file(day))
            for day in self.days(days)
        }

    def read(self, days: Days = None) -> DataFrame:
        """Read rows with the declared schema plus a per-file ``row_no``. Files with the same schema share a scan."""
        files_by_schema = defaultdict(list)
        for day, footer in self.footers(days).items():
            if footer.rows:
                files_by_schema[footer.schema].append(self._file(day))
        with tuned(self.spark, get_read_settings(self.spark, self.root)):
            scans = [
                self._declared(self.spark.read.parquet(*files))
                for files in files_by_schema.values()
            ]
        return reduce(
            DataFrame.union,
            scans,
            create_literal_df(self.spark, {**self.layout, "row_no": "bigint"}),
        )

    def publish(
        self, df: DataFrame, days: Collection[date], order: Sequence[Column | str] = ()
    ) -> None:
        """Overwrite the files for ``days`` with their rows sorted by ``order``. Each file is published atomically."""
        formatters = {"date": "string({})".format, "timestamp": iso_text}
        columns = [
            f"{formatters.get(dtype, str)(name)} AS {name}"
            for name, dtype in self.layout.items()
        ]
        by_day_df = (
            df.selectExpr(*columns, "event_date AS day")
            .repartition("day")
            .sortWithinPartitions("day", *order)
        )
        with filesystem.draft_folder(self.spark, self.root) as staging_dir, tuned(
            self.spark, WRITE_SETTINGS
        ):
            by_day_df.write.partitionBy("day").option("maxRecordsPerFile", 0).parquet(
                f"{staging_dir}/rows"
            )
            staged_files = filesystem.glob_paths(
                self.spark, f"{staging_dir}/rows/day=*/*.parquet"
            )
            files = {
                date.fromisoformat(file.split("/")[-2].removeprefix("day=")): file
                for file in staged_files
            }
            for day in set(days) & set(files):
                filesystem.move_file_atomically(self.spark, files[day], self._file(day))
            if empty_days := set(days) - set(files):
                create_literal_df(self.spark, self.layout).selectExpr(
                    *columns
                ).write.parquet(f"{staging_dir}/empty")
                empty_parquet = filesystem.read_small_file(
                    self.spark,
                    *filesystem.glob_paths(self.spark, f"{staging_dir}/empty/part*"),
                )
                for day in empty_days:
                    filesystem.write_small_file(
                        self.spark, self._file(day), empty_parquet
                    )

    def _file(self, day: date) -> str:
        return f"{self.root}/{day.isoformat()}/{self.name}.parquet"

    def _declared(self, df: DataFrame) -> DataFrame:
        exprs = {name: name for name in df.columns}
        exprs |= {
            name: parse_as_type(name, self.layout.get(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        exprs["event_date"] = "split_part(_metadata.file_path, '/', -2)"
        columns = (
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in self.layout.items()
        )
        return df.selectExpr(*columns, "_metadata.row_index + 1 AS row_no")
