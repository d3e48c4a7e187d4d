"""Cleaning: deduplicate and validate incoming rows, then write them to Silver or the rejects table."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from tokentide.functions.sql import is_in
from tokentide.layers.silver import count_validation_outcomes, get_rejected_events
from tokentide.plans.admission import (
    admit_additions,
    select_valid_events,
    deduplicate_arrivals,
    prefilter_arrivals,
)
from tokentide.runtime import cached, checkpoint, run_concurrently, workspace
from tokentide.sources.day_table import Days
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id

STAGE = "clean"

DaySelector = Callable[[DataFrame, Sequence[date]], Sequence[date]]


def clean(
    lake: Lake, target_date: date | None = None, run_id: str | None = None
) -> DataFrame:
    """Overwrite Silver and the rejects table for one or all Bronze days and return the run metrics."""
    run = StageRun(STAGE, run_id or new_run_id(), target_date)
    clean_days(lake, run.target_days, run)
    return lake.runs.stage_record(run.run_id, STAGE)


def clean_days(
    lake: Lake, days: Days, run: StageRun, select_days: DaySelector | None = None
) -> list[date]:
    """Clean the given days that have input data, log the Bronze row outcomes and return the processed days.

    A day with Bronze rows is fully overwritten, and stored as empty if no rows remain. Other days may
    contain imported events that cannot be rebuilt, so only their missing additions are appended.

    ``select_days`` is called with each batch's pending Silver events and its days, before they are overwritten.
    Days that it does not return are left unchanged.
    """
    lake = lake.current()
    bronze_days = lake.bronze.days(days)
    append_only_days = sorted(set(lake.additions.days(days)) - set(bronze_days))
    admit_additions(lake, append_only_days)

    overwritten_days, metrics = [], []
    for batch in batched(bronze_days, lake.days_per_pass):
        with workspace(lake.spark):
            raw_df, bloom_filter = prefilter_arrivals(lake, batch)
            with cached(raw_df):
                validated_df = deduplicate_arrivals(lake, raw_df, bloom_filter)
                events = select_valid_events(lake, validated_df, batch)
                selected_days = select_days(events, batch) if select_days else batch
                if selected_days:
                    metrics.append(
                        _overwrite_days(
                            lake, selected_days, raw_df, validated_df, events
                        )
                    )
                    overwritten_days += selected_days
    if metrics:
        lake.runs.record(run, reduce(DataFrame.union, metrics))
    return sorted(overwritten_days + append_only_days)


def _overwrite_days(
    lake: Lake,
    days: Sequence[date],
    raw_df: DataFrame,
    validated_df: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Overwrite the given partitions of Silver and the rejects table, and return the Bronze row counts by outcome."""
    raw_df, validated_df, events = (
        df.filter(is_in("event_date", days)) for df in (raw_df, validated_df, events)
    )
    silver = lake.silver
    is_from_bronze = "delivery_no IS NULL"
    *_, outcome_counts = run_concurrently(
        lake.spark,
        [
            lambda: silver.replace(
                events,
                days,
                record_empty_days=True,
                in_place=silver.fits_in_place(raw_df),
            ),
            lambda: lake.rejects.replace(get_rejected_events(validated_df), days),
            lambda: checkpoint(
                count_validation_outcomes(
                    raw_df.filter(is_from_bronze), validated_df.filter(is_from_bronze)
                )
            ),
        ],
    )
    return outcome_counts.unpivot(
        "event_date", None, "metric", "metric_value"
    ).selectExpr("*", "'all' AS label")
