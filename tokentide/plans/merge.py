"""Merging: incrementally add rows that bypass ingestion to Silver, and preserve them across rebuilds."""

from pyspark.sql import DataFrame

from tokentide.functions.sql import literal, named_columns
from tokentide.layers.silver import (
    EVENT_KEY,
    IS_VALID,
    deduplicate_and_validate,
    with_validation_errors,
)
from tokentide.operators.calendar import collect_days
from tokentide.operators.dedup import first_per_key
from tokentide.operators.joins import join_null_safe
from tokentide.operators.sieve import KeyBloomFilter, build_duplicate_key_filter
from tokentide.plans.admission import (
    ADDED,
    BLOCKED,
    DUPLICATE,
    INVALID,
    PRESENT,
    admit_additions,
)
from tokentide.runtime import WIDE_ROW_SETTINGS, stored, tuned
from tokentide.schema.tables import BRONZE_SCHEMA
from tokentide.sources.day_table import Days
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id

_ARRIVAL_KEY = f"md5(to_json(struct({', '.join(BRONZE_SCHEMA)}, fate = '{DUPLICATE}' AS is_duplicate))) AS arrival_key"


def merge_delivery(lake: Lake, delivery: DataFrame) -> DataFrame:
    """Merge a delivery of Bronze rows into Silver and return the run's outcome counts per day.

    The merge is insert-only: events already in their date partition are unchanged, and existing files are
    never rewritten. It is idempotent across reruns and restarts. Call ``refresh_gold`` afterwards to update Gold.
    """
    run = StageRun("merge", new_run_id())
    take_delivery(lake, delivery, "merged", run)
    return lake.runs.stage_record(run.run_id, run.stage)


def take_delivery(
    lake: Lake, delivery: DataFrame, origin: str, run: StageRun
) -> DataFrame:
    """Append the rows to the additions table, insert new events into Silver and return each row with its ``fate``.

    The run is logged first and Silver is written last, so any data that reaches Silver can be rebuilt and is
    already marked for re-aggregation.
    """
    lake = lake.current()
    with tuned(lake.spark, WIDE_ROW_SETTINGS):
        # Only imported rows may have a null source_file in Silver.
        delivery = delivery.fillna(origin, ["source_file"])
        indexed_df = stored(
            delivery.select("*", *named_columns(row_no="monotonically_increasing_id()"))
        )
        days = collect_days(indexed_df)
        bloom_filter, existing_keys = _find_duplicate_candidates(lake, indexed_df, days)
        # Materialize the outcomes before writing to Silver, since they depend on its current contents.
        keyed_df = stored(
            _with_merge_outcomes(
                lake, indexed_df, bloom_filter, existing_keys
            ).selectExpr("* EXCEPT (row_no)", _ARRIVAL_KEY)
        )
    classified_df = keyed_df.drop("arrival_key")
    if not days:
        return classified_df

    outcome_groups = classified_df.groupBy(
        "event_date", *named_columns(metric="concat(fate, '_rows')", label="'all'")
    )
    lake.runs.record(run, outcome_groups.agg(*named_columns(metric_value="count(*)")))
    (delivery_no,) = (
        lake.additions.read(days)
        .selectExpr("coalesce(max(delivery_no), 0) + 1")
        .first()
    )
    lineage_columns = named_columns(
        delivery_no=literal(delivery_no), origin=literal(origin)
    )
    lake.additions.append_missing(
        keyed_df.select("*", *lineage_columns), ["arrival_key"], days
    )
    admit_additions(lake, days, existing_keys)
    return classified_df


def read_silver_with_origin(lake: Lake, days: Days = None) -> DataFrame:
    """Read Silver with an ``origin`` column: ``loaded``, ``merged`` or ``restored``."""
    added_df = first_per_key(
        lake.additions.read(days).filter(f"fate = '{ADDED}'"),
        EVENT_KEY,
        ["delivery_no"],
    )
    joined_df = join_null_safe(
        lake.silver.read(days), added_df.select(*EVENT_KEY, "origin"), EVENT_KEY, "left"
    )
    return joined_df.fillna("loaded", ["origin"])


def _find_duplicate_candidates(
    lake: Lake, delivery: DataFrame, days: Days
) -> tuple[KeyBloomFilter, DataFrame]:
    """Return a Bloom filter of duplicate event keys, and the Silver keys that match it.

    Earlier additions are included, since an interrupted merge may not have written all of them to Silver.
    """
    existing_keys = lake.silver.read(days).select(*EVENT_KEY)
    incoming_keys = delivery.select(*EVENT_KEY).union(
        lake.additions.read(days).select(*EVENT_KEY)
    )
    bloom_filter = build_duplicate_key_filter(incoming_keys, EVENT_KEY, existing_keys)
    return bloom_filter, stored(bloom_filter.caught(existing_keys))


def _with_merge_outcomes(
    lake: Lake,
    indexed_df: DataFrame,
    bloom_filter: KeyBloomFilter,
    existing_keys: DataFrame,
) -> DataFrame:
    """Add the merge outcome as ``fate``, shuffling only events that may be duplicated in the delivery or in Silver."""
    # Aliases may populate fields during validation, but the row is stored with its original values.
    aliased_fields = sorted(
        set(lake.amendments.other_names.values()) & set(BRONZE_SCHEMA)
    )
    unique_df = bloom_filter.passed(indexed_df).selectExpr(
        "*",
        "false AS is_stored",
        *(f"{name} AS sent_{name}" for name in aliased_fields),
    )
    unique_df = _classify_new_events(
        lake, with_validation_errors(unique_df, lake.amendments)
    ).drop(*aliased_fields)
    unique_df = unique_df.withColumnsRenamed(
        {f"sent_{name}": name for name in aliased_fields}
    ).select(*indexed_df.columns, "fate")

    candidates_df = stored(bloom_filter.caught(indexed_df))
    deduplicated_df = deduplicate_and_validate(
        candidates_df.select(*BRONZE_SCHEMA, "row_no"), lake.amendments
    )
    outcomes = _classify_new_events(
        lake,
        join_null_safe(
            deduplicated_df,
            existing_keys.selectExpr("*", "true AS is_stored"),
            EVENT_KEY,
            "left",
        ),
    )
    candidates_df = candidates_df.join(
        stored(outcomes.select("row_no", "fate").distinct()), "row_no", "left"
    )
    return unique_df.unionByName(
        candidates_df.fillna(DUPLICATE, ["fate"]).hint("rebalance", "event_date")
    )


def _classify_new_events(lake: Lake, first_copies: DataFrame) -> DataFrame:
    outcome_expr = f"""CASE WHEN NOT {IS_VALID} THEN '{INVALID}' WHEN is_removed THEN '{BLOCKED}'
                    WHEN is_stored THEN '{PRESENT}' ELSE '{ADDED}' END"""
    removed_users = lake.removed_users.lookup().selectExpr(
        "user_id", "true AS is_removed"
    )
    return first_copies.join(removed_users, "user_id", "left").select(
        "*", *named_columns(fate=outcome_expr)
    )
