"""Operational reports on loads: input volume, rejected data and current table totals."""

from datetime import date

from pyspark.sql import DataFrame

from tokentide.functions.exact import micros_to_usd, usd_to_micros, rounded_percent
from tokentide.functions.sql import literal_list, named_columns, only_if
from tokentide.layers.bronze import filter_json_files
from tokentide.operators.calendar import create_days_df, days_between
from tokentide.operators.tallies import aggregate_daily_counts
from tokentide.sources.lake import Lake
from tokentide.sources.landing import list_landed_files

_INGEST_TOTALS = ("files_scanned", "bronze_rows", "bronze_files", "quarantined_files")


def data_quality(lake: Lake, first: date, last: date) -> DataFrame:
    """Return landing volume, quarantine rate and Gold completeness per day, including days with no data."""
    days = days_between(first, last)
    gold_partition_days = [
        day for table in lake.gold.values() for day in table.days(days)
    ]
    expected_table_count = f"{len(lake.gold)}L"
    counts_df = aggregate_daily_counts(
        [
            (create_days_df(lake.spark, days), {}),
            (
                filter_json_files(list_landed_files(lake.landing, days)),
                {"landing_files": "1"},
            ),
            (lake.quarantine.read(days), {"quarantine_files": "1"}),
            (lake.silver.read(days), {"silver_rows": "1"}),
            (
                create_days_df(lake.spark, gold_partition_days),
                {"gold_tables_found": "1"},
            ),
        ]
    )
    denominator = "greatest(landing_files, 1)"
    return counts_df.selectExpr(
        "event_date",
        "landing_files",
        "quarantine_files",
        f"{rounded_percent('quarantine_files', denominator, 2)} AS quarantine_rate",
        f"{rounded_percent('landing_files - quarantine_files', denominator, 1)} AS validity_rate",
        "silver_rows",
        f"{rounded_percent('gold_tables_found', expected_table_count, 1)} AS gold_completeness",
        "gold_tables_found",
        f"{expected_table_count} AS gold_tables_expected",
    ).orderBy("event_date")


def run_history(lake: Lake) -> DataFrame:
    """Return the completed stages of all runs with their duration and date coverage, most recent first."""
    by_stage = lake.runs.history().groupBy(
        "run_id", "stage", "started_at", "duration_seconds", "target_date"
    )
    agg_exprs = named_columns(
        days="count(DISTINCT event_date)",
        first_day="min(event_date)",
        last_day="max(event_date)",
    )
    return by_stage.agg(*agg_exprs).orderBy("started_at", ascending=False)


def ingest_totals(metrics_df: DataFrame) -> DataFrame:
    """Sum an ingestion run's metrics across days; the four standard totals are zero if no files landed."""
    defaults_df = metrics_df.sparkSession.sql(
        f"SELECT explode(array({literal_list(_INGEST_TOTALS)})), 'all', 0L"
    )
    combined_df = metrics_df.select("metric", "label", "metric_value").union(
        defaults_df
    )
    return combined_df.groupBy("metric", "label").agg(
        *named_columns(metric_value="sum(metric_value)")
    )


def load_summary(lake: Lake, metrics_df: DataFrame) -> DataFrame:
    """Return a load's outcome counts and Gold totals for each day that had landing files.

    Gold totals are null for days with no Bronze rows, since Gold is not built for those days.
    """

    def metric_expr(*metrics: str, label: str = "all") -> str:
        return only_if(
            f"metric IN ({literal_list(metrics)}) AND label = '{label}'", "metric_value"
        )

    outcome_metrics = {
        "landing_files": metric_expr("files_scanned"),
        "quarantined_files": metric_expr("quarantined_files"),
        "bronze_rows": metric_expr("bronze_rows"),
        "duplicates_dropped": metric_expr("duplicates_dropped"),
        "rejected_rows": metric_expr("enum_rejects", "required_rejects"),
        "silver_rows": metric_expr("rows_out"),
    }
    gold_metrics = {
        "gold_days": metric_expr("row_count", label="conversation_stats"),
        "users": metric_expr("row_count", label="user_activity"),
        "invocations": metric_expr("control_total", label="model_perf"),
        "prompts": metric_expr("control_total", label="prompt_analytics"),
        "feedback": metric_expr("control_total", label="feedback_summary"),
        "started": metric_expr("control_total", label="conversation_stats"),
    }
    gold_totals = {
        "user_count": "users",
        "total_invocations": "invocations",
        "total_cost_usd": micros_to_usd("coalesce(cost_micros, 0)"),
        "total_prompts": "prompts",
        "total_feedback": "feedback",
        "total_conversations_started": "started",
    }
    model_perf_df = lake.gold["model_perf"].read()
    costs_df = model_perf_df.groupBy("event_date").agg(
        *named_columns(cost_micros=f"sum({usd_to_micros('total_cost_usd')})")
    )
    summary_df = (
        aggregate_daily_counts([(metrics_df, outcome_metrics | gold_metrics)])
        .filter("landing_files > 0")
        .join(costs_df, "event_date", "left")
    )
    return summary_df.selectExpr(
        "event_date",
        *outcome_metrics,
        *(
            f"{only_if('gold_days > 0', expr)} AS {name}"
            for name, expr in gold_totals.items()
        ),
    )


def stored_day_totals(lake: Lake) -> DataFrame:
    """Return the current Silver and Gold totals for each Gold day, including empty days."""
    gold = lake.gold
    counts_df = aggregate_daily_counts(
        [
            (
                create_days_df(lake.spark, gold["conversation_stats"].days()),
                {"gold_days": "1"},
            ),
            (lake.silver.read(), {"silver_rows": "1"}),
            (
                gold["model_perf"].read(),
                {"model_perf_rows": "1", "total_invocations": "invocation_count"},
            ),
            (gold["user_activity"].read(), {"user_activity_rows": "1"}),
            (gold["prompt_analytics"].read(), {"total_prompts": "submission_count"}),
            (gold["feedback_summary"].read(), {"total_feedback": "count"}),
        ]
    )
    return counts_df.filter("gold_days > 0").select(
        "event_date",
        "silver_rows",
        "model_perf_rows",
        "user_activity_rows",
        "total_invocations",
        "total_prompts",
        "total_feedback",
    )


def removal_summary(lake: Lake, metrics_df: DataFrame) -> DataFrame:
    """Return daily removed, blocked and added row counts from removal and merge runs, with current table totals."""
    metric_names = ("removed_rows", "blocked_rows", "added_rows")
    outcome_metrics = {
        name: only_if(f"metric = '{name}'", "metric_value") for name in metric_names
    }
    usage_metrics = {
        "total_invocations": "invocation_count",
        "cost_micros": usd_to_micros("total_cost_usd"),
    }
    counts_df = aggregate_daily_counts(
        [
            (create_days_df(lake.spark, lake.silver.days()), {}),
            (
                metrics_df.filter(f"metric IN ({literal_list(metric_names)})"),
                outcome_metrics,
            ),
            (lake.silver.read(), {"silver_rows": "1"}),
            (lake.gold["user_activity"].read(), {"user_count": "1"}),
            (lake.gold["model_perf"].read(), usage_metrics),
            (lake.gold["feedback_summary"].read(), {"total_feedback": "count"}),
        ]
    )
    cost_expr = f"{micros_to_usd('cost_micros')} AS total_cost_usd"
    return counts_df.selectExpr(
        "* EXCEPT (cost_micros, total_feedback)", cost_expr, "total_feedback"
    )


def file_destinations(lake: Lake) -> DataFrame:
    """Return each ingested file's size and destination: Bronze (with its event) or quarantine (with a reason)."""
    bronze_df = lake.bronze.read().selectExpr(
        "event_date",
        "source_file",
        "file_bytes",
        "'bronze' AS destination",
        "event_id",
        "event_type",
    )
    quarantined_df = lake.quarantine.read().selectExpr(
        "event_date",
        "original_filename AS source_file",
        "octet_length(coalesce(original_bytes, binary(original_content))) AS file_bytes",
        "'quarantine' AS destination",
        "quarantine_reason",
    )
    return bronze_df.unionByName(quarantined_df, allowMissingColumns=True)


def version_outcomes(lake: Lake) -> DataFrame:
    """Return each file's outcome in a mixed-version ingestion, with the fields renamed by the schema upgrade."""
    bronze_df = lake.bronze.read().selectExpr(
        "event_date",
        "source_file",
        "IF(startswith(schema_version, '1.'), 'upgraded', 'current') AS outcome",
        "schema_version",
        "event_id",
        "event_type",
        "event_timestamp",
        "model_name",
        "prompt_char_count",
        "prompt_token_count",
        "response_token_count",
        "inference_latency_ms",
        "response_id",
        "rating_value",
        "turn_count",
    )
    quarantined_df = lake.quarantine.read().selectExpr(
        "event_date", "original_filename AS source_file", "quarantine_reason AS outcome"
    )
    return bronze_df.unionByName(quarantined_df, allowMissingColumns=True)
