"""Response latency metrics, trends and anomaly detection."""

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions import utc
from tokentide.functions.exact import ratio, overflow_safe_sum
from tokentide.functions.sql import named_columns, only_if
from tokentide.operators.quantiles import (
    LOWER_MEDIAN,
    ceiling_position,
    exact_quantiles,
    with_lower_median,
)

TREND_DAYS = 7
MIN_PEERS = 5
ANOMALY_SCORE_THRESHOLD = 5

_HAS_VALID_LATENCY = f"{event.IS_SUCCESSFUL_RESPONSE} AND event_timestamp IS NOT NULL AND total_latency_ms IS NOT NULL"


def latency_stages_by_hour(events: DataFrame) -> DataFrame:
    """Compute mean latency per model and hour of day, split into queue, inference and overhead time."""
    responses = events.filter(
        f"{_HAS_VALID_LATENCY} AND queue_wait_ms IS NOT NULL AND inference_latency_ms IS NOT NULL"
    )
    hourly = responses.groupBy(
        "model_name", *named_columns(hour=utc.hour_of_day("event_timestamp"))
    ).agg(
        *named_columns(
            responses="count(*)",
            latency=overflow_safe_sum("total_latency_ms"),
            queue=overflow_safe_sum("queue_wait_ms"),
            inference=overflow_safe_sum("inference_latency_ms"),
        )
    )
    model_mean = ratio(
        "sum(latency) OVER (PARTITION BY model_name)",
        "sum(responses) OVER (PARTITION BY model_name)",
    )
    return hourly.selectExpr(
        "model_name",
        "hour",
        "responses",
        f"{ratio('latency', 'responses')} AS avg_latency_ms",
        f"{ratio('queue', 'responses')} AS avg_queue_ms",
        f"{ratio('inference', 'responses')} AS avg_inference_ms",
        f"{ratio('latency - queue - inference', 'responses')} AS avg_overhead_ms",
        f"{ratio(ratio('latency', 'responses'), model_mean)} AS slowdown",
    )


def latency_trend(events: DataFrame) -> DataFrame:
    """Compute each model's daily mean latency, seven-day rolling mean and least-squares slope over all days.

    The slope weights every response equally but is computed from daily counts and sums alone.
    """
    daily = (
        events.filter(_HAS_VALID_LATENCY)
        .groupBy("model_name", *named_columns(event_day=utc.day_of("event_timestamp")))
        .agg(
            *named_columns(
                responses="count(*)", latency=overflow_safe_sum("total_latency_ms")
            )
        )
    )
    model_window = "OVER (PARTITION BY model_name)"
    rolling_window = f"OVER (PARTITION BY model_name ORDER BY event_day RANGE {TREND_DAYS - 1} PRECEDING)"
    mean_day = ratio(
        f"sum(responses * day_no) {model_window}", f"sum(responses) {model_window}"
    )
    mean_latency = ratio(
        f"sum(latency) {model_window}", f"sum(responses) {model_window}"
    )
    centred = daily.selectExpr(
        "*", f"datediff(event_day, min(event_day) {model_window}) AS day_no"
    ).selectExpr(
        "*",
        f"day_no - {mean_day} AS x",
        f"latency - responses * {mean_latency} AS y_sum",
    )
    return centred.selectExpr(
        "model_name",
        "event_day",
        "responses",
        f"{ratio('latency', 'responses')} AS avg_latency_ms",
        f"{ratio(f'sum(latency) {rolling_window}', f'sum(responses) {rolling_window}')} AS avg_latency_7d_ms",
        f"{ratio(f'sum(x * y_sum) {model_window}', f'sum(responses * x * x) {model_window}')} AS slope_ms_per_day",
    )


def latency_anomalies(
    events: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Detect hours when a region's median latency was far above its baseline for that hour of day.

    The baseline is the median of the peer group: one hourly median per day for the same region and hour.
    The score is the distance from the baseline in median absolute deviations, which makes it robust
    to daily seasonality and to the outliers themselves.
    """
    responses = events.filter(f"{_HAS_VALID_LATENCY} AND server_region IS NOT NULL")
    hourly_medians = exact_quantiles(
        responses.selectExpr(
            "server_region",
            f"{utc.hour_start('event_timestamp')} AS hour_start",
            "total_latency_ms",
        ),
        keys=["server_region", "hour_start"],
        value="total_latency_ms",
        positions={"median_ms": LOWER_MEDIAN},
        totals={"responses": "count(*)"},
    ).selectExpr("*", f"{utc.hour_of_day('hour_start')} AS hour")
    peer_keys = ["server_region", "hour"]
    deviations = with_lower_median(
        hourly_medians, peer_keys, "median_ms", "baseline_ms"
    ).selectExpr(
        "*",
        "abs(median_ms - baseline_ms) AS deviation",
        f"count(*) OVER (PARTITION BY {', '.join(peer_keys)}) AS peers",
    )
    return (
        with_lower_median(deviations, peer_keys, "deviation", "spread_ms")
        .selectExpr("*", f"{ratio('median_ms - baseline_ms', 'spread_ms')} AS score")
        .filter(f"peers >= {MIN_PEERS} AND score > {threshold}")
        .select(
            "server_region",
            "hour_start",
            "responses",
            "median_ms",
            "baseline_ms",
            "spread_ms",
            "score",
        )
    )


def generation_speed(events: DataFrame) -> DataFrame:
    """Compute time to first token (TTFT) and token throughput per model and instance type.

    Only successful responses are included: failed ones report a TTFT of 0 ms, which biases
    the mean in Gold downward.
    """
    has_throughput_data = (
        "inference_latency_ms > 0 AND response_token_count IS NOT NULL"
    )
    speed_stats = exact_quantiles(
        events.filter(event.IS_SUCCESSFUL_RESPONSE),
        keys=["model_name", "server_instance_type"],
        value="time_to_first_token_ms",
        positions={"median_ttft_ms": LOWER_MEDIAN, "p95_ttft_ms": ceiling_position(95)},
        totals={
            "responses": "count(*)",
            "tokens": overflow_safe_sum(
                only_if(has_throughput_data, "response_token_count")
            ),
            "inference_ms": overflow_safe_sum(
                only_if(has_throughput_data, "inference_latency_ms")
            ),
        },
    )
    return speed_stats.selectExpr(
        "* EXCEPT (tokens, inference_ms)",
        f"1000 * {ratio('tokens', 'inference_ms')} AS tokens_per_second",
    )
