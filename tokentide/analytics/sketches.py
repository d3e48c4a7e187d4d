"""Approximate metrics computed from data sketches.

Daily percentiles and distinct counts cannot be rolled up to a week. Sketches are mergeable, so each
day is aggregated once and any period can then be queried without rescanning events.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.functions import events as event
from tokentide.functions.exact import total
from tokentide.functions.sql import literal, named_columns, only_if
from tokentide.functions.utc import start_of_week
from tokentide.operators.calendar import create_days_df, days_between
from tokentide.sources.day_table import DaySource, Days, DayTable

# These sizes give about 0.2% rank error for quantiles (KLL) and 0.6% error for distinct counts (HLL).
_QUANTILE_SKETCH_SIZE = 2_048
_DISTINCT_SKETCH_BITS = 15

# Tracking this many users bounds each count's error to 0.1% of the model's requests, so a 1.5%
# threshold separates every user with 2% or more from those under 1%.
_MAX_TRACKED_USERS = 3_000
_HEAVY_HITTER_SHARE = 0.015

ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def get_latency_sketch_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table that stores one KLL latency sketch per day and model."""
    schema = {
        "event_date": "date",
        "model_name": "string",
        "responses": "bigint",
        "sketch": "binary",
    }
    return DayTable(spark, path, schema)


def refresh_latency_sketches(
    silver: DaySource, sketch_table: DayTable, days: Days = None
) -> None:
    """Overwrite the latency sketches for the given Silver days (all days by default)."""
    responses = silver.read(days).filter(
        f"{event.IS_RESPONSE} AND total_latency_ms IS NOT NULL"
    )
    sketches = responses.groupBy("event_date", "model_name").agg(
        *named_columns(
            responses="count(*)",
            sketch=f"kll_sketch_agg_bigint(total_latency_ms, {_QUANTILE_SKETCH_SIZE})",
        )
    )
    sketch_table.replace(sketches, sketch_table.days(days))


def estimate_latency_percentiles(sketch_table: DayTable) -> DataFrame:
    """Estimate each model's latency percentiles per week (labelled by its Monday) and over ``all`` days."""
    periods = sketch_table.read().selectExpr(
        "*", f"explode(array('all', string({start_of_week('event_date')}))) AS period"
    )
    merged = periods.groupBy("model_name", "period").agg(
        *named_columns(
            responses="sum(responses)",
            sketch=f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})",
        )
    )
    return merged.selectExpr(
        "* EXCEPT (sketch)",
        *(
            f"double(kll_sketch_get_quantile_bigint(sketch, {p / 100}D)) AS p{p}_latency_ms"
            for p in (50, 95, 99)
        ),
    )


def get_user_sketch_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table that stores one HLL sketch of logged-in users per day."""
    schema = {"event_date": "date", "successful_logins": "bigint", "sketch": "binary"}
    return DayTable(spark, path, schema)


def refresh_user_sketches(
    silver: DaySource, sketch_table: DayTable, days: Days = None
) -> None:
    """Overwrite the user sketches for the given Silver days (all by default), including days without logins."""
    user_hash = only_if(event.IS_SUCCESSFUL_LOGIN, "xxhash64(user_id)")
    sketches = (
        silver.read(days)
        .groupBy("event_date")
        .agg(
            *named_columns(
                successful_logins=f"count({user_hash})",
                sketch=f"hll_sketch_agg({user_hash}, {_DISTINCT_SKETCH_BITS})",
            )
        )
    )
    sketch_table.replace(sketches, sketch_table.days(days))


def estimate_active_users(sketch_table: DayTable) -> DataFrame:
    """Estimate daily, weekly and monthly active users as of every calendar day in the table's date range."""
    calendar_days = _get_date_range(sketch_table.days())
    max_age_days = max(ACTIVE_USER_WINDOWS.values()) - 1
    exploded_sketches = (
        sketch_table.read()
        .selectExpr("*", f"explode(sequence(0, {max_age_days})) AS age")
        .selectExpr("event_date + age AS event_date", "* EXCEPT (event_date)")
    )
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({only_if(f'age < {window_days}', 'sketch')}, true))"
        for name, window_days in ACTIVE_USER_WINDOWS.items()
    }
    return (
        exploded_sketches.filter(
            f"event_date <= {literal(max(calendar_days, default=None))}"
        )
        .unionByName(
            create_days_df(sketch_table.spark, calendar_days), allowMissingColumns=True
        )
        .groupBy("event_date")
        .agg(
            *named_columns(
                successful_logins=total(only_if("age = 0", "successful_logins")),
                **estimate_exprs,
            )
        )
    )


def heavy_users(events: DataFrame) -> DataFrame:
    """Find users with 2% or more of a model's requests, using a fixed-size top-k sketch per model."""
    top_k = int(1 / _HEAVY_HITTER_SHARE) + 10
    top_users = (
        events.filter(f"{event.IS_RESPONSE} AND model_name IS NOT NULL")
        .groupBy("model_name")
        .agg(
            *named_columns(
                model_requests="count(*)",
                leaders=f"approx_top_k(user_id, {top_k}, {_MAX_TRACKED_USERS})",
            )
        )
    )
    return top_users.selectExpr(
        "model_name",
        "inline(leaders) AS (user_id, estimated_requests)",
        "model_requests",
    ).filter(f"estimated_requests >= model_requests * {_HEAVY_HITTER_SHARE}")


def _get_date_range(days: Sequence[date]) -> list[date]:
    return days_between(days[0], days[-1]) if days else []
