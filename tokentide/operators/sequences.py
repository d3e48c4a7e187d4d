"""Skew-tolerant window functions over each key's ordered rows.

A standard window sends all rows of a key to one task. Here, skewed keys are first range-partitioned
into ordered slices. The window runs within each slice, and a one-row summary per slice propagates
lag/lead values and running totals across slice boundaries. Other keys only need a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.sql import named_columns, is_in
from tokentide.operators.joins import join_null_safe
from tokentide.runtime import checkpoint

SKEW_THRESHOLD_SETTING = "spark.tokentide.crowdedKeyRows"
_DEFAULT_SKEW_THRESHOLD = 10_000
_MOST_LISTED_KEYS = 1_000
_MOST_ROWS_PER_TASK = 5_000_000

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function in three stages: aggregate each slice, propagate across slices, evaluate per row.

    The SQL templates may reference ``{value}``, the sort ``{order}``, the ``{window}`` specification
    and the ``{carry}`` column produced by the previous stage.
    """

    value: str
    summary: str
    across: str
    within: str


def lag_non_null(value: str) -> SlicedWindowFunction:
    """Build a window function that returns the previous non-null ``value``."""
    return _nearest_non_null(value, "max_by", "lag")


def lead_non_null(value: str) -> SlicedWindowFunction:
    """Build a window function that returns the next non-null ``value``."""
    return _nearest_non_null(value, "min_by", "lead")


def sum_preceding(value: str) -> SlicedWindowFunction:
    """Build a window function that sums ``value`` over the preceding rows, defaulting to 0."""
    return SlicedWindowFunction(
        value,
        summary="sum({value})",
        across=f"sum({{carry}}) OVER ({{window}} {_PRECEDING_FRAME})",
        within=f"coalesce({{carry}}, 0) + coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME}), 0)",
    )


def sum_over_key(value: str) -> SlicedWindowFunction:
    """Build a window function that sums ``value`` over all rows with the same key."""
    return SlicedWindowFunction(
        value,
        summary="sum({value})",
        across=f"sum({{carry}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        within=f"coalesce({{carry}}, sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME}))",
    )


def _nearest_non_null(
    value: str, aggregate_fn: str, offset_fn: str
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        summary=f"{aggregate_fn}({{value}}, IF({{value}} IS NOT NULL, struct({{order}}), NULL))",
        across=f"{offset_fn}({{carry}}) IGNORE NULLS OVER ({{window}})",
        within=f"coalesce({offset_fn}({{value}}) IGNORE NULLS OVER ({{window}}), {{carry}})",
    )


def detect_skewed_keys(rows: DataFrame, key: str) -> str | None:
    """Return a SQL predicate matching the skewed keys, or None if there are none.

    The predicate only affects partitioning, never the result, so ``rows`` may be any cheap superset
    of the window's input. Only the largest keys are listed explicitly; if the list is full and even
    its smallest key is too large for one task, the predicate matches every key.
    """
    threshold = int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD))
    )
    key_counts = rows.groupBy(key).count().filter(f"count > {threshold}")
    top_keys = key_counts.orderBy(F.desc("count")).take(_MOST_LISTED_KEYS)
    if not top_keys:
        return None
    if (
        len(top_keys) == _MOST_LISTED_KEYS
        and top_keys[-1]["count"] > _MOST_ROWS_PER_TASK
    ):
        return "true"
    key_values = [row[key] for row in top_keys]
    is_listed = is_in(
        key, [key_value for key_value in key_values if key_value is not None]
    )
    return f"IF({key} IS NULL, {None in key_values}, {is_listed})"


def assign_range_slices(
    rows: DataFrame, order: Sequence[str], most_rows: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``order`` and add a 1-based ``slice_no`` for each shuffle partition.

    Callers that load a slice into memory can pass ``most_rows`` to cap the slice size. Range
    boundaries are sampled, so the result is checkpointed to keep them consistent across reads.
    """
    partitioned_df = rows.repartitionByRange(*order)
    slice_index = "spark_partition_id()"
    if most_rows:
        partitioned_df = partitioned_df.sortWithinPartitions(*order)
        slice_index = f"monotonically_increasing_id() div {most_rows}"
    return checkpoint(partitioned_df.selectExpr("*", f"{slice_index} + 1 AS slice_no"))


def slice_skewed_keys(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    crowded: str | None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add ``slice_no``: ordered ranges for keys matching the skew predicate ``crowded``, and 0 for the rest."""
    unsliced_df = rows.selectExpr("*", "0 AS slice_no")
    if crowded is None:
        return unsliced_df
    return unsliced_df.filter(f"NOT ({crowded})").unionByName(
        assign_range_slices(rows.filter(crowded), [key, *order], most_rows)
    )


def apply_sliced_windows(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, treating each key's slices as a single ascending window partition.

    The number of slices must not exceed the number of shuffle partitions, which bounds the broadcast size.
    """
    slice_keys = [*keys, "slice_no"]
    order_by = ", ".join(order)
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    cross_slice_window = f"{partition_clause} ORDER BY slice_no"
    within_slice_window = f"PARTITION BY {', '.join(slice_keys)} ORDER BY {order_by}"

    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for name, window_fn in window_fns.items():
        carry_column = f"carried_{name}"
        summary_exprs[carry_column] = window_fn.summary.format(
            value=window_fn.value, order=order_by
        )
        carry_exprs[carry_column] = window_fn.across.format(
            carry=carry_column, window=cross_slice_window
        )
        result_exprs[name] = window_fn.within.format(
            value=window_fn.value, carry=carry_column, window=within_slice_window
        )

    slice_summaries = (
        sliced_df.filter("slice_no > 0")
        .groupBy(*slice_keys)
        .agg(*named_columns(**summary_exprs))
    )
    carry_df = slice_summaries.select(
        *slice_keys,
        *named_columns(**carry_exprs, slices=f"count(*) OVER ({partition_clause})"),
    )
    # Only a slice's first and last keys can span a boundary, so at most two rows per slice are broadcast.
    boundary_df = F.broadcast(carry_df.filter("slices > 1").drop("slices"))
    joined_df = join_null_safe(sliced_df, boundary_df, slice_keys, "left")
    return joined_df.select("*", *named_columns(**result_exprs)).drop(
        "slice_no", *carry_exprs
    )


def apply_ordered_windows(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    crowded: str | None,
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``key`` and sorted by ``order`` ascending, nulls first."""
    return apply_sliced_windows(
        slice_skewed_keys(rows, key, order, crowded), [key], order, **window_fns
    )
