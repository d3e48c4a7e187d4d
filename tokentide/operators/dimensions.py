"""Break down metrics by multiple dimensions in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot ``dimensions`` into rows, with the column name in ``dimension`` and its value in ``segment``."""
    id_columns = [name for name in df.columns if name not in dimensions]
    return df.unpivot(id_columns, list(dimensions), "dimension", "segment")
