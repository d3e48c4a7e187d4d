"""Reliability metrics: server health, errors, incidents and model version comparisons."""

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions import utc
from tokentide.functions.exact import (
    micros_to_usd,
    percent,
    ratio,
    total,
    overflow_safe_sum,
)
from tokentide.functions.sql import named_columns, only_if
from tokentide.operators.dimensions import unpivot_dimensions
from tokentide.operators.quantiles import (
    LOWER_MEDIAN,
    ceiling_position,
    exact_quantiles,
)
from tokentide.operators.runs import sessionize

SERVER_DIMENSIONS = ("server_id", "server_region", "server_instance_type")
INCIDENT_GAP_HOURS = 4

# A group of responses is failing if it has at least two failures and a failure rate of 30% or more.
IS_FAILING = "(failures >= 2 AND failures * 10 >= responses * 3)"


def server_health(events: DataFrame) -> DataFrame:
    """Compute failure rates and latency per server, region and instance type."""
    responses = events.filter(event.IS_RESPONSE).select(
        *SERVER_DIMENSIONS,
        "status",
        "total_latency_ms",
        "queue_wait_ms",
        "inference_latency_ms",
    )
    count_exprs = {
        "responses": "count(*)",
        "errors": "count_if(status = 'error')",
        "timeouts": "count_if(status = 'timeout')",
        "rate_limited": "count_if(status = 'rate_limited')",
    }
    segment_stats = exact_quantiles(
        unpivot_dimensions(responses, SERVER_DIMENSIONS),
        keys=["dimension", "segment"],
        value="total_latency_ms",
        positions={"p95_latency_ms": ceiling_position(95)},
        totals={
            **count_exprs,
            "queue_sum": overflow_safe_sum("queue_wait_ms"),
            "queue_count": "count(queue_wait_ms)",
            "inference_sum": overflow_safe_sum("inference_latency_ms"),
            "inference_count": "count(inference_latency_ms)",
        },
    )
    return segment_stats.selectExpr(
        "dimension",
        "segment",
        *count_exprs,
        f"{percent('errors', 'responses')} AS error_rate_pct",
        f"{percent('errors + timeouts + rate_limited', 'responses')} AS failure_rate_pct",
        f"{ratio('queue_sum', 'queue_count')} AS avg_queue_ms",
        f"{ratio('inference_sum', 'inference_count')} AS avg_inference_ms",
        "p95_latency_ms",
    )


def error_breakdown(events: DataFrame) -> DataFrame:
    """Break down each model's failures by status and error code, with affected users and wasted cost."""
    # Keep non-failed responses in one null-status group per model so they count toward its total.
    failure_cols = {
        name: only_if(event.IS_FAILED_RESPONSE, name)
        for name in ("status", "error_code", "user_id")
    }
    status_counts = (
        events.filter(event.IS_RESPONSE)
        .select(
            "model_name", *named_columns(cost_micros=event.COST_MICROS, **failure_cols)
        )
        .groupBy("model_name", "status", "error_code")
        .agg(
            *named_columns(
                responses="count(*)",
                users="count(DISTINCT user_id)",
                cost_micros=total("cost_micros"),
            )
        )
    )
    model_window = "OVER (PARTITION BY model_name)"
    return status_counts.selectExpr(
        "model_name",
        "status",
        "error_code",
        "responses AS failures",
        "users AS affected_users",
        f"{percent('responses', f'sum(IF(status IS NULL, 0, responses)) {model_window}')} AS share_of_failures_pct",
        f"{percent('responses', f'sum(responses) {model_window}')} AS share_of_requests_pct",
        f"{micros_to_usd('cost_micros')} AS wasted_cost_usd",
    ).filter("status IS NOT NULL")


def error_incidents(events: DataFrame) -> DataFrame:
    """Sessionize each region's failing hours into incidents, with affected users and the most common error code."""
    hour_keys = ["server_region", "hour"]
    incident_keys = ["server_region", "run_no"]
    responses = events.filter(
        f"{event.IS_RESPONSE} AND event_timestamp IS NOT NULL AND server_region IS NOT NULL"
    )
    with_hour = responses.selectExpr(
        "*", f"{utc.hour_start('event_timestamp')} AS hour"
    )
    hourly = with_hour.groupBy(*hour_keys).agg(
        *named_columns(
            responses="count(*)", failures=f"count_if({event.IS_FAILED_RESPONSE})"
        )
    )

    incident_window = f"OVER (PARTITION BY {', '.join(incident_keys)})"
    incident_cols = {
        "started_at": f"min(hour) {incident_window}",
        "ended_at": f"timestamp_seconds(unix_seconds(max(hour) {incident_window}) + {utc.SECONDS_PER_HOUR})",
        "bad_hours": f"count(*) {incident_window}",
        "responses": f"sum(responses) {incident_window}",
        "failures": f"sum(failures) {incident_window}",
    }
    runs = sessionize(
        hourly.filter(IS_FAILING),
        ["server_region"],
        "hour",
        "hour",
        INCIDENT_GAP_HOURS * utc.SECONDS_PER_HOUR,
    )
    incident_hours = runs.select(*hour_keys, *named_columns(**incident_cols))
    return (
        with_hour.filter(event.IS_FAILED_RESPONSE)
        .join(incident_hours, hour_keys)
        .groupBy("server_region", *incident_cols)
        .agg(
            *named_columns(
                affected_users="count(DISTINCT user_id)",
                top_error_code="mode(error_code, true)",
            )
        )
    )


def model_version_comparison(legacy: DataFrame) -> DataFrame:
    """Compare each model version's success rate and median latency with the previous version's.

    Uses the legacy archive because only schema version 1 events include the model version.
    """
    responses = legacy.filter(
        f"{event.IS_RESPONSE} AND model_id IS NOT NULL AND model_version IS NOT NULL"
    ).distinct()
    version_stats = exact_quantiles(
        responses.selectExpr(
            "*",
            f"{only_if(event.IS_SUCCESSFUL_RESPONSE, 'total_latency_ms')} AS good_latency_ms",
        ),
        keys=["model_id", "model_version"],
        value="good_latency_ms",
        positions={"median_latency_ms": LOWER_MEDIAN},
        totals={
            "responses": "count(*)",
            "successes": f"count_if({event.IS_SUCCESSFUL_RESPONSE})",
        },
        minima={"first_day": "min(event_date)"},
    ).selectExpr("*", f"{percent('successes', 'responses')} AS success_rate_pct")
    version_window = "OVER (PARTITION BY model_id ORDER BY first_day, model_version)"
    return version_stats.selectExpr(
        "model_id",
        "model_version",
        "first_day",
        "responses",
        "success_rate_pct",
        "median_latency_ms",
        f"lag(model_version) {version_window} AS previous_version",
        f"lag(success_rate_pct) {version_window} AS previous_success_rate_pct",
        f"median_latency_ms - lag(median_latency_ms) {version_window} AS latency_change_ms",
    )
