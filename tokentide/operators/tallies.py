"""Combine daily metrics from multiple tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from tokentide.functions.exact import clamp_to_bigint, clamped_sum_or_zero
from tokentide.functions.sql import named_columns


def aggregate_daily_counts(
    sources: Sequence[tuple[DataFrame, Mapping[str, str]]],
) -> DataFrame:
    """Sum each source's integer metrics by day, returning one row per day present in any source.

    A metric is 0 on days missing from its source. The sources are unioned and aggregated once,
    which replaces a chain of full outer joins with a single shuffle of one row per day per task.
    """
    metric_dfs = [
        df.selectExpr(
            "event_date",
            *(f"{clamp_to_bigint(expr)} AS {name}" for name, expr in metrics.items()),
        )
        for df, metrics in sources
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = {
        name: clamped_sum_or_zero(name) for _, metrics in sources for name in metrics
    }
    return combined_df.groupBy("event_date").agg(*named_columns(**totals))
