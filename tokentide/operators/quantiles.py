"""Exact quantiles of integer values, computed from a histogram instead of sorting every row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns


def nearest_position(percentile: int) -> str:
    """Return SQL for the rank closest to ``percentile`` percent of the way from the first rank to the last."""
    return f"((value_count - 1) * {percentile} + 50) div 100 + 1"


def ceiling_position(percentile: int) -> str:
    """Return SQL for the lowest rank with at least ``percentile`` percent of the values at or below it."""
    return f"(value_count * {percentile} + 99) div 100"


LOWER_MEDIAN = ceiling_position(50)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, str],
    totals: Mapping[str, str],
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key with the values at the ranks in ``positions``, plus ``totals`` from the same scan.

    Rows are pre-aggregated to a count per distinct value before the shuffle, so a group of billions
    of latencies is reduced to one row per distinct millisecond value.

    ``totals`` maps output names to count or sum expressions, and ``minima`` to min expressions.
    Rows with a null value contribute to these aggregates but not to the quantiles.
    """
    minima = minima or {}
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value} ROWS"
    histogram = df.groupBy(*keys, value).agg(
        *named_columns(occurrences=f"count({value})", **totals, **minima)
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(occurrences) OVER ({window_prefix} UNBOUNDED PRECEDING) AS last_position",
        f"sum(occurrences) OVER ({window_prefix} BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS value_count",
    )
    quantile_exprs = {
        name: f"min(IF(last_position >= {position}, {value}, NULL))"
        for name, position in positions.items()
    }
    merge_exprs = {name: f"sum({name})" for name in totals} | {
        name: f"min({name})" for name in minima
    }
    return cumulative_counts.groupBy(*keys).agg(
        *named_columns(**quantile_exprs, **merge_exprs)
    )


def with_lower_median(
    df: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Add a column with the per-key lower median of a non-null value. Use only for groups of bounded size."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return (
        df.selectExpr(
            "*",
            f"cume_dist() OVER ({partition_clause} ORDER BY {value}) AS share_up_to",
        )
        .selectExpr(
            "*",
            f"min(IF(share_up_to >= 0.5, {value}, NULL)) OVER ({partition_clause}) AS {output_column}",
        )
        .drop("share_up_to")
    )
