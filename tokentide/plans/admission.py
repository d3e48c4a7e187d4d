"""Select which incoming rows to load into Silver.

Rows arrive in deliveries: each daily Bronze partition, merge or replay is one delivery. Within a delivery,
only an event's first occurrence is considered, valid or not. Across deliveries, the first valid record to
reach Silver is kept. Rows from removed users are always excluded.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tokentide.functions.sql import is_in
from tokentide.layers.silver import (
    EVENT_KEY,
    IS_VALID,
    deduplicate_and_validate,
    get_rejected_events,
    cast_to_silver_schema,
    with_validation_errors,
)
from tokentide.operators.dedup import first_per_key
from tokentide.operators.sieve import KeyBloomFilter, build_duplicate_key_filter
from tokentide.operators.small_tables import create_literal_df
from tokentide.runtime import WIDE_ROW_SETTINGS, cached, run_concurrently, stored, tuned
from tokentide.schema.tables import ARRIVAL_SCHEMA, BRONZE_SCHEMA
from tokentide.sources.lake import Lake

# Possible outcomes for a merged or replayed row, in order of precedence.
DUPLICATE = "duplicate"
INVALID = "invalid"
BLOCKED = "blocked"
PRESENT = "already_present"
ADDED = "added"

# An added row's key was not yet in Silver, so it ranks ahead of any Bronze duplicate, whose ``delivery_no`` is null.
ARRIVAL_ORDER = [f"fate <=> '{ADDED}' DESC", "delivery_no"]


def prefilter_arrivals(
    lake: Lake, days: Sequence[date]
) -> tuple[DataFrame, KeyBloomFilter]:
    """Return Bronze rows and deduplicated additions with validation errors, plus the filter that flagged Bronze duplicates."""
    additions_df = (
        _validate_additions(lake, days)
        if lake.additions.days(days)
        else create_literal_df(lake.spark, ARRIVAL_SCHEMA)
    )
    bronze_df = lake.bronze.read(days)
    duplicate_filter = build_duplicate_key_filter(bronze_df, EVENT_KEY)
    return (
        with_validation_errors(
            duplicate_filter.marked(bronze_df), lake.amendments
        ).unionByName(additions_df, allowMissingColumns=True),
        duplicate_filter,
    )


def deduplicate_arrivals(
    lake: Lake, arrivals_df: DataFrame, duplicate_filter: KeyBloomFilter
) -> DataFrame:
    """Deduplicate the output of ``prefilter_arrivals``. Only candidate duplicates are shuffled, and only once."""
    with tuned(lake.spark, WIDE_ROW_SETTINGS):
        candidates_df = duplicate_filter.caught(arrivals_df).select(*BRONZE_SCHEMA)
        deduplicated_df = stored(
            deduplicate_and_validate(candidates_df, lake.amendments).hint(
                "rebalance", "event_date"
            )
        )
    return duplicate_filter.passed(arrivals_df).unionByName(
        deduplicated_df, allowMissingColumns=True
    )


def select_valid_events(
    lake: Lake, validated_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the rows eligible for Silver, cast to its schema. Only candidate duplicates across deliveries are re-ranked."""
    valid_df = lake.removed_users.exclude(validated_df.filter(IS_VALID))
    if days_with_additions := lake.additions.days(days):
        duplicate_filter = build_duplicate_key_filter(
            validated_df.filter(is_in("event_date", days_with_additions)), EVENT_KEY
        )
        valid_df = duplicate_filter.settle(
            valid_df,
            partial(first_per_key, keys=EVENT_KEY, order=ARRIVAL_ORDER),
            gather_by="event_date",
        )
    return cast_to_silver_schema(valid_df, lake.amendments)


def admit_additions(
    lake: Lake, days: Sequence[date], existing_keys: DataFrame | None = None
) -> None:
    """Append the additions for ``days`` that are missing from Silver or the rejects table, without rewriting files.

    Pass ``existing_keys``, the Silver keys that may overlap with these additions, to avoid reading Silver.
    """

    def append_to_silver(validated_df: DataFrame) -> None:
        events = select_valid_events(lake, validated_df, days)
        in_place = lake.silver.fits_in_place(validated_df)
        lake.silver.append_missing(events, ["event_id"], days, existing_keys, in_place)

    def append_to_rejects(validated_df: DataFrame) -> None:
        lake.rejects.append_missing(
            get_rejected_events(validated_df), ["event_id", "delivery_no"], days
        )

    if days := lake.additions.days(days):
        with cached(_validate_additions(lake, days)) as validated_df:
            run_concurrently(
                lake.spark,
                [
                    partial(append_to_silver, validated_df),
                    partial(append_to_rejects, validated_df),
                ],
            )


def _validate_additions(lake: Lake, days: Sequence[date]) -> DataFrame:
    return with_validation_errors(
        lake.additions.read(days).filter(f"fate != '{DUPLICATE}'"), lake.amendments
    )
