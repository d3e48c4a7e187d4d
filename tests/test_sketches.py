"""Test that estimates stay within their error bounds on inputs that exceed every sketch's capacity."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests.support.compare import run_sql
from tests.support.events import (
    DAY,
    create_bronze_df,
    login,
    collect_records,
    create_silver_df,
    values,
)
from tokentide.analytics import queries, sketches
from tokentide.audits.producers import field_profile
from tokentide.audits.queries import approx_field_profile


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write a 40-day dataset with one missing day, tens of thousands of users and a few heavy hitters."""
    data_dir = tmp_path_factory.mktemp("busy")
    events_df = spark.range(300_000).selectExpr(
        f"DATE'{DAY}' + int(pmod(hash(id), 40)) AS event_date",
        "IF(id % 2 = 0, 'user_login', 'model_response') AS event_type",
        "IF(id % 7 = 0, 'failure', 'success') AS login_status",
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 31 = 1 THEN 'heavy' WHEN id % 71 = 2 THEN 'light'"
        " ELSE string(pmod(hash(id, 1), 60000)) END AS user_id",
        "IF(id % 5 = 0, NULL, concat('m', id % 5 div 4)) AS model_name",
        "bigint(exp(pmod(hash(id, 2), 1200000) / 1e5)) - 3 AS total_latency_ms",
    )
    events_df.filter(f"event_date != DATE'{DAY}' + 5").coalesce(1).write.parquet(
        str(data_dir / "parts")
    )
    next((data_dir / "parts").glob("*.parquet")).rename(
        data_dir / "silver_events.parquet"
    )
    return str(data_dir)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_percentile_rank_error_is_within_one_percent(spark, busy_dir):
    exact = run_sql(
        """SELECT model_name, period, list(total_latency_ms ORDER BY total_latency_ms) AS latencies
           FROM (SELECT *, unnest(['all', date_trunc('week', event_date)::DATE::VARCHAR]) AS period FROM silver_events)
           WHERE event_type = 'model_response' GROUP BY ALL""",
        busy_dir,
    )
    sorted_latencies = {
        (row["model_name"], row["period"]): row["latencies"]
        for row in exact.to_pylist()
    }
    estimates = collect_records(queries.approx_latency_percentiles(spark, busy_dir))
    assert len(estimates) == len(sorted_latencies)
    for row in estimates:
        latencies = sorted_latencies[row["model_name"], row["period"]]
        assert row["responses"] == len(latencies)
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_latency_ms"]
            assert 100 * bisect_left(latencies, estimate) <= (percentile + 1) * len(
                latencies
            )
            assert 100 * bisect_right(latencies, estimate) >= (percentile - 1) * len(
                latencies
            )


def test_active_user_estimates_are_within_five_percent(spark, busy_dir):
    exact = run_sql(
        "SELECT event_date, list(user_id) AS users FROM silver_events"
        " WHERE event_type = 'user_login' AND login_status = 'success' GROUP BY ALL",
        busy_dir,
    )
    logins_by_date = {row["event_date"]: row["users"] for row in exact.to_pylist()}
    estimates = collect_records(queries.approx_active_users(spark, busy_dir))
    assert len(estimates) == 40
    for row in estimates:
        assert row["successful_logins"] == len(
            logins_by_date.get(row["event_date"], [])
        )
        for window, window_days in sketches.ACTIVE_USER_WINDOWS.items():
            active_users = set().union(
                *(
                    logins_by_date.get(row["event_date"] - timedelta(days=offset), [])
                    for offset in range(window_days)
                )
            )
            assert is_close(row[window], len(active_users))


def test_days_without_logins_and_long_gaps_count_as_zero(spark, lake, tmp_path):
    lake.silver.replace(
        create_silver_df(spark, login(), login(at=40 * 86_400, login_status="locked"))
    )
    sketch_table = sketches.get_user_sketch_table(spark, str(tmp_path / "summaries"))
    sketches.refresh_user_sketches(lake.silver, sketch_table)
    assert [
        mau
        for _, mau in values(
            sketches.estimate_active_users(sketch_table), "event_date", "mau"
        )
    ] == [1] * 30 + [0] * 11


def test_approx_heavy_users_finds_all_heavy_hitters_without_false_positives(
    spark, busy_dir
):
    exact = run_sql(
        """SELECT model_name, user_id, count(*) AS requests, sum(count(*)) OVER (PARTITION BY model_name) AS total
           FROM silver_events WHERE event_type = 'model_response' AND model_name IS NOT NULL
           GROUP BY model_name, user_id QUALIFY requests >= 0.01 * total ORDER BY ALL""",
        busy_dir,
    ).to_pylist()
    assert [row["user_id"] for row in exact] == ["", "heavy"] * 2
    heavy_users_df = queries.approx_heavy_users(spark, busy_dir)
    assert values(heavy_users_df, *heavy_users_df.columns) == [
        (
            row["model_name"],
            row["user_id"],
            pytest.approx(row["requests"], abs=int(row["total"]) / 100),
            row["total"],
        )
        for row in exact
    ]


def test_field_profile_matches_exact_counts(spark, samples):
    data_dir = str(samples / "sf0.1")
    exact = run_sql(
        """SELECT event_type, field_name, count(*), count(*) - count(value), count(*) FILTER (value = ''),
               max(length(value)), count(DISTINCT value)
           FROM bronze_events UNPIVOT INCLUDE NULLS (value FOR field_name IN (
               COLUMNS(* EXCLUDE (event_type, event_date, payload_event_date, source_file))))
           GROUP BY ALL ORDER BY event_type NULLS FIRST, field_name""",
        data_dir,
    )
    profile_df = approx_field_profile(spark, data_dir)
    for (*counts, estimate), row in zip(
        values(profile_df, *profile_df.columns), exact.to_pylist(), strict=True
    ):
        *expected, distinct_count = row.values()
        assert counts == expected and is_close(estimate, distinct_count)


def test_field_profile_counts_empty_string_as_value_and_length_in_characters(spark):
    profile_df = field_profile(
        create_bronze_df(
            spark, login(user_id=""), login(user_id="é😀"), login(user_id=None)
        )
    )
    metric_columns = ("null_count", "empty_count", "max_length", "distinct_estimate")
    assert values(profile_df.filter("field_name = 'user_id'"), *metric_columns) == [
        (1, 1, 2, 2)
    ]
