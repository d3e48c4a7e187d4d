"""Gap-based sessionization of time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tokentide.functions.utc import MICROS_PER_SECOND, micros_between


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Add ``run_no``, a per-key session number that increments after each gap longer than ``max_gap_seconds``.

    Intervals may overlap. Callers pre-aggregate events into one interval per time bucket, so the
    rows per key are bounded by the number of buckets, regardless of event volume.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start}"
    gap = micros_between(
        f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        start,
    )
    return (
        intervals.selectExpr(
            "*", f"{gap} > {max_gap_seconds * MICROS_PER_SECOND} AS after_gap"
        )
        .selectExpr(
            "*",
            f"count_if(after_gap) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run_no",
        )
        .drop("after_gap")
    )
