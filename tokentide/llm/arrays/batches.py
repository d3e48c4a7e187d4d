"""Run vectorized code inside Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tokentide.runtime import add_library_to_worker_path

# Vectorized code allocates temporaries many times larger than its input; this limit keeps them near CPU cache size.
SLICE_BYTES = 2 << 20


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(rows) <= 1 or rows.nbytes <= max_bytes:
        yield rows
    else:
        yield from iter_slices(rows.slice(0, len(rows) // 2), max_bytes)
        yield from iter_slices(rows.slice(len(rows) // 2), max_bytes)


def compute_struct_column(
    input_expr: str, compute: Callable[[pa.Array], Sequence], schema_ddl: str
) -> Column:
    """Build a struct column with an Arrow UDF. ``compute`` maps a slice of ``input_expr`` to one array per field."""
    add_library_to_worker_path(SparkSession.active())
    struct_type = DataType.fromDDL(schema_ddl)
    schema = to_arrow_schema(struct_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_record_batch(compute(chunk), schema).to_struct_array()
                for chunk in iter_slices(values)
            ]
        )

    return F.arrow_udf(process_batch, struct_type)(F.expr(input_expr))


def with_computed_columns(
    df: DataFrame,
    input_expr: str,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl``, computed as in ``compute_struct_column``.

    Other columns stay in the JVM. Each slice's result is yielded immediately, so the output can safely
    be several times larger than the input.
    """
    add_library_to_worker_path(df.sparkSession)
    struct_type = DataType.fromDDL(schema_ddl)
    schema = to_arrow_schema(struct_type)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for values in batches for chunk in iter_slices(values)):
            yield _to_record_batch(compute(chunk), schema).to_struct_array()

    temp_column = f"computed_{uuid4().hex}"
    computed_df = df.withColumn(
        temp_column, F.arrow_udf(process_partition, struct_type)(F.expr(input_expr))
    )
    return computed_df.withColumns(
        {name: F.col(f"{temp_column}.{name}") for name in schema.names}
    ).drop(temp_column)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition, producing any number of rows.

    ``transform`` consumes the partition's slices and yields batches with one array per output column.
    """
    add_library_to_worker_path(df.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            chunk for batch in batches for chunk in iter_slices(batch)
        ):
            yield _to_record_batch(columns, schema)

    return df.mapInArrow(process_partition, schema_ddl)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)
