"""Migration: convert the version 1 archive to a table with the version 2 schema."""

from pyspark.sql import DataFrame

from tokentide.layers.legacy import upgrade_events
from tokentide.schema.events import FIELD_TYPES
from tokentide.sources.day_table import DayTable


def migrate(legacy: DataFrame, prices: DataFrame, path: str) -> DataFrame:
    """Upgrade the legacy events, overwrite their date partitions in the table at ``path`` and return the table."""
    table = DayTable(
        legacy.sparkSession, path, FIELD_TYPES, sort_by=["event_timestamp"]
    )
    table.replace(upgrade_events(legacy, prices))
    return table.read()
