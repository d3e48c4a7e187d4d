"""Helpers for building date lists and date DataFrames."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tokentide.operators.small_tables import create_literal_df


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date`` inclusive, or an empty list if the range is reversed."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def parse_days(names: Iterable[str]) -> list[date]:
    """Parse names in ``YYYY-MM-DD`` format as dates, skipping all others."""
    days = []
    for name in names:
        with suppress(ValueError):
            if (day := date.fromisoformat(name)).isoformat() == name:
                days.append(day)
    return days


def collect_days(df: DataFrame) -> list[date]:
    """Collect the distinct partition dates in ``df``, in ascending order."""
    return sorted(
        row.event_date for row in df.select("event_date").distinct().collect()
    )


def create_days_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with an ``event_date`` column and one row per day."""
    return create_literal_df(spark, {"event_date": "date"}, [(day,) for day in days])
