"""Small DataFrames built from literal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tokentide.functions.sql import LiteralValue, literal_list
from tokentide.schema.tables import TableSchema, to_ddl


def create_literal_df(
    spark: SparkSession,
    schema: TableSchema,
    rows: Sequence[Sequence[LiteralValue]] = (),
) -> DataFrame:
    """Create a DataFrame with ``rows`` (empty by default) inlined in the query plan, so no Python worker is needed."""
    structs = ", ".join(f"struct({literal_list(row)})" for row in rows)
    # LIMIT 0 marks the relation as empty, which lets the optimizer prune joins and unions with it.
    limit = "" if rows else "LIMIT 0"
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{to_ddl(schema)}>>)) {limit}"
    )
