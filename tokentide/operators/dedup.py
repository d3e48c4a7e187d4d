"""Row deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tokentide.runtime import stored


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are grouped together.

    Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle, so each map
    task emits one row per key and even billions of duplicates of a key cannot overload a single task.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        rows.selectExpr("*", f"{row_number} AS copy_no")
        .filter("copy_no = 1")
        .drop("copy_no")
    )


def deduplicate_events(
    events: DataFrame, columns: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Keep each event's row with the earliest ``event_date``, then filter by ``condition`` and select ``columns``.

    Silver is only deduplicated within a day, so use this before matching ids across days.
    Events with a null id are dropped. It takes one scan and one shuffle of only the required columns,
    and the result is materialised so that repeated reads do not recompute it.
    """
    deduplicated_df = first_per_key(
        events.filter("event_id IS NOT NULL"), ["event_id"], ["event_date"]
    )
    return stored(deduplicated_df.filter(condition).selectExpr(*columns))
