"""Reconcile row counts and totals across the Bronze, Silver and Gold layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import usd_to_micros
from tokentide.functions.sql import named_columns, only_if
from tokentide.layers.silver import DEDUP_ORDER, EVENT_KEY
from tokentide.operators.sieve import build_duplicate_key_filter
from tokentide.operators.tallies import aggregate_daily_counts
from tokentide.plans.admission import DUPLICATE
from tokentide.sources.day_table import Days
from tokentide.sources.lake import Lake

# Gold rounds cost to four decimal places, so each row can be off by up to 0.00005 USD.
_TOLERANCE_MICROS_PER_ROW = 50

# Check name -> (expected, actual, tolerance) SQL expressions.
_CHECKS = {
    "rows": ("arrived_rows", "silver_rows + rejects + passed_over", "0L"),
    "responses": ("silver_responses", "gold_responses", "0L"),
    "prompts": ("silver_prompts", "gold_prompts", "0L"),
    "feedback": ("silver_feedback", "gold_feedback", "0L"),
    "output_tokens": ("silver_tokens", "gold_tokens", "0L"),
    "cost_micros": (
        "silver_cost",
        "gold_cost",
        f"{_TOLERANCE_MICROS_PER_ROW} * model_rows",
    ),
}


class ReconciliationError(RuntimeError):
    """Raised when the layers of a lake fail reconciliation."""


def reconcile_layers(lake: Lake, days: Days = None) -> DataFrame:
    """Check for each day that every received row is accounted for and Gold totals match Silver.

    Every metric is recomputed from its stored layer rather than taken from the run log, so a
    missing or stale partition is reported as unbalanced.
    """
    silver_metrics = {
        "silver_rows": "1",
        "silver_responses": event.IS_RESPONSE,
        "silver_prompts": event.IS_PROMPT,
        "silver_feedback": event.IS_FEEDBACK,
        "silver_tokens": event.OUTPUT_TOKENS,
        "silver_cost": event.COST_MICROS,
    }
    model_metrics = {
        "model_rows": "1",
        "gold_responses": "invocation_count",
        "gold_cost": usd_to_micros("total_cost_usd"),
    }
    daily_counts_df = aggregate_daily_counts(
        [
            (
                _count_arrivals(lake, days),
                {
                    "arrived_rows": "copies",
                    "passed_over": "copies - rejected - int(is_due)",
                },
            ),
            (lake.rejects.read(days), {"rejects": "1"}),
            (lake.silver.read(days), silver_metrics),
            (lake.gold["model_perf"].read(days), model_metrics),
            (
                lake.gold["prompt_analytics"].read(days),
                {"gold_prompts": "submission_count"},
            ),
            (lake.gold["feedback_summary"].read(days), {"gold_feedback": "count"}),
            (
                lake.gold["user_activity"].read(days),
                {"gold_tokens": "total_output_tokens"},
            ),
        ]
    )
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in _CHECKS.items()
    )
    return daily_counts_df.selectExpr(
        "event_date",
        f"stack({len(_CHECKS)}, {stack_args}) AS (check_name, expected, actual, tolerance)",
    ).selectExpr(
        "* EXCEPT (tolerance)",
        "abs(CAST(expected AS DECIMAL(20)) - actual) <= tolerance AS balanced",
    )


def assert_reconciled(lake: Lake, days: Days = None) -> None:
    """Raise ``ReconciliationError`` if any ``reconcile_layers`` check fails."""
    failed_checks = (
        reconcile_layers(lake, days)
        .filter("NOT balanced")
        .select("event_date", "check_name")
        .collect()
    )
    if failed_checks:
        raise ReconciliationError(
            ", ".join(
                f"{check_name} on {day}" for day, check_name in sorted(failed_checks)
            )
        )


def _count_arrivals(lake: Lake, days: Days) -> DataFrame:
    """Count received and rejected copies per event, and flag whether it is expected in Silver (``is_due``).

    A Silver row without a ``source_file`` was imported and counts as a separate delivery.
    Most event keys appear only once across these inputs, so they bypass the aggregation.
    """
    copy_struct = f"struct({', '.join(DEDUP_ORDER)}, user_id)"
    sources = [
        (lake.bronze.read(days), named_columns(copies="1", copy=copy_struct)),
        (
            lake.silver.read(days).filter("source_file IS NULL"),
            named_columns(copies="1", copy=copy_struct, delivery_no="0"),
        ),
        (
            lake.additions.read(days),
            [
                *named_columns(
                    copies="1", copy=only_if(f"fate != '{DUPLICATE}'", copy_struct)
                ),
                "delivery_no",
            ],
        ),
        (lake.rejects.read(days), [*named_columns(copies="0"), "delivery_no"]),
    ]
    projected_dfs = (df.select(*EVENT_KEY, *columns) for df, columns in sources)
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projected_dfs
    )
    duplicate_filter = build_duplicate_key_filter(combined_df, EVENT_KEY)
    removed_users_df = lake.removed_users.lookup().selectExpr(
        "user_id", "true AS is_removed"
    )

    def classify_deliveries(deliveries_df: DataFrame) -> DataFrame:
        arrivals_df = (
            deliveries_df.filter("copies > 0")
            .selectExpr("*", "first_copy.user_id")
            .join(removed_users_df, "user_id", "left")
        )
        is_due = "first_copy IS NOT NULL AND NOT is_rejected AND is_removed IS NULL"
        return arrivals_df.select(
            *EVENT_KEY,
            "copies",
            *named_columns(rejected="int(is_rejected)", is_due=is_due),
        )

    unique_df = duplicate_filter.passed(combined_df).select(
        "*", *named_columns(is_rejected="false", first_copy="copy")
    )
    grouped_df = (
        duplicate_filter.caught(combined_df)
        .groupBy(*EVENT_KEY, "delivery_no")
        .agg(
            *named_columns(
                copies="sum(copies)",
                is_rejected="any(copies = 0)",
                first_copy="min(copy)",
            )
        )
    )
    aggregations = named_columns(
        copies="sum(copies)", rejected="sum(rejected)", is_due="any(is_due)"
    )
    return (
        classify_deliveries(grouped_df)
        .groupBy(*EVENT_KEY)
        .agg(*aggregations)
        .unionByName(classify_deliveries(unique_df))
    )
