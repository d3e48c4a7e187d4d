"""Data lake layers and their storage locations."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from tokentide import filesystem
from tokentide.runtime import create_scratch_dir
from tokentide.schema import tables
from tokentide.schema.amendments import NO_AMENDMENTS, Amendments
from tokentide.sources.day_table import DaySource, DayTable, EventTypeTable
from tokentide.sources.extracts import Extract, open_extract
from tokentide.sources.landing import LandingFolders
from tokentide.sources.register import AppendOnlyTable
from tokentide.sources.run_log import RunLog

DAYS_PER_PASS = 60


@dataclass(frozen=True)
class Lake:
    """The layers that jobs read and write. A read-only layer may be backed by a flat extract.

    ``quarantine`` stores files rejected during ingestion, and ``rejects`` stores rows rejected during cleaning.
    ``additions`` stores rows from merges and replays, which loads never overwrite. Silver is derived from
    Bronze, ``additions``, ``removed_users`` and the event schema changes in ``amendments``.

    Ingestion and cleaning persist rows on the executors while writing to multiple tables, so they
    process days in batches of ``days_per_pass``.
    """

    spark: SparkSession
    landing: DaySource
    bronze: DayTable | Extract
    silver: DayTable | Extract
    gold: Mapping[str, DayTable]
    quarantine: DayTable
    rejects: DayTable
    additions: DayTable
    removed_users: AppendOnlyTable
    runs: RunLog
    schema_file: str
    days_per_pass: int = DAYS_PER_PASS
    amendments: Amendments = NO_AMENDMENTS

    def current(self) -> "Lake":
        """Return this lake with the latest saved schema changes applied."""
        if not filesystem.exists(self.spark, self.schema_file):
            return self
        amendments = Amendments.from_json(
            filesystem.read_small_file(self.spark, self.schema_file)
        )
        return replace(
            self,
            amendments=amendments,
            silver=replace(self.silver, layout=amendments.silver_layout),
        )

    def amend(self, schema_change: Amendments) -> "Lake":
        """Save an event schema change for all subsequent jobs. Existing partitions are not rewritten."""
        amendments = self.current().amendments.followed_by(schema_change)
        filesystem.write_small_file(
            self.spark, self.schema_file, amendments.to_json().encode()
        )
        return self.current()


def open_lake(
    spark: SparkSession,
    root: str,
    *,
    landing_root: str | None = None,
    bronze_root: str | None = None,
    silver_root: str | None = None,
    gold_root: str | None = None,
    quarantine_root: str | None = None,
    bundles: bool = False,
    days_per_pass: int = DAYS_PER_PASS,
) -> Lake:
    """Open the lake at ``root``. Each layer's root can be overridden, and the paths need not exist yet."""
    gold_root = gold_root or f"{root}/gold"
    quarantine_root = quarantine_root or f"{root}/quarantine"
    return Lake(
        spark,
        landing=LandingFolders(spark, landing_root or f"{root}/landing", bundles),
        bronze=EventTypeTable(
            spark, bronze_root or f"{root}/bronze", tables.BRONZE_SCHEMA, is_bulky=True
        ),
        silver=open_silver_table(spark, silver_root or f"{root}/silver"),
        gold={
            name: DayTable(spark, f"{gold_root}/{name}", schema)
            for name, schema in tables.GOLD_SCHEMAS.items()
        },
        quarantine=DayTable(
            spark, f"{quarantine_root}/files", tables.QUARANTINE_SCHEMA
        ),
        rejects=DayTable(spark, f"{quarantine_root}/rows", tables.REJECTS_SCHEMA),
        additions=DayTable(
            spark, f"{root}/additions", tables.ADDITIONS_SCHEMA, is_bulky=True
        ),
        removed_users=AppendOnlyTable(
            spark, f"{root}/removed_users", tables.USERS_SCHEMA, key=["user_id"]
        ),
        runs=RunLog(spark, f"{root}/runs"),
        schema_file=f"{root}/schema.json",
        days_per_pass=days_per_pass,
    ).current()


def open_silver_table(spark: SparkSession, path: str) -> DayTable:
    """Open a Silver table whose files are sorted by event timestamp."""
    return DayTable(
        spark, path, tables.SILVER_SCHEMA, sort_by=["event_timestamp"], is_bulky=True
    )


def create_scratch_lake(spark: SparkSession, data_dir: str, **extracts: str) -> Lake:
    """Create a lake in a scratch directory with some layers backed by extracts, e.g. ``silver="silver_events"``."""
    lake = open_lake(spark, create_scratch_dir(spark))
    return replace(
        lake,
        **{
            layer: open_extract(spark, data_dir, name)
            for layer, name in extracts.items()
        },
    )
