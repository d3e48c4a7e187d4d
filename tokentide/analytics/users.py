"""User analytics: activity, segment usage, subscription history, login failures and retention."""

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions import utc
from tokentide.functions.exact import micros_to_usd, percent, clamped_sum_or_zero, total
from tokentide.functions.sql import named_columns, only_if
from tokentide.operators.dedup import deduplicate_events, first_per_key
from tokentide.operators.dimensions import unpivot_dimensions
from tokentide.operators.runs import sessionize
from tokentide.operators.sequences import (
    detect_skewed_keys,
    lead_non_null,
    sum_over_key,
    lag_non_null,
    apply_ordered_windows,
    sum_preceding,
)
from tokentide.runtime import checkpoint

SEGMENT_DIMENSIONS = ("subscription_tier", "device_type", "country_code")
STREAK_GAP_SECONDS = 600
MIN_STREAK_LENGTH = 3


def daily_active_users(events: DataFrame) -> DataFrame:
    """Count active users and failed logins per day, overall and by every combination of segment dimensions."""
    grouping_labels = ", ".join(
        only_if(f"grouping({name}) = 0", f"'{name}'") for name in SEGMENT_DIMENSIONS
    )
    dimensions = ", ".join(SEGMENT_DIMENSIONS)
    # Pre-aggregate logins per user before the cube expands every row into eight.
    per_user = (
        events.filter(event.IS_LOGIN)
        .groupBy("event_date", "user_id", *SEGMENT_DIMENSIONS)
        .agg(
            *named_columns(
                logins="count(*)",
                successes=f"count_if({event.IS_SUCCESSFUL_LOGIN})",
                failures=f"count_if({event.IS_FAILED_LOGIN})",
            )
        )
    )
    return events.sparkSession.sql(
        f"""
        SELECT event_date,
               coalesce(nullif(concat_ws(',', {grouping_labels}), ''), 'total') AS grouped_by,
               {dimensions},
               count(DISTINCT IF(successes > 0, user_id, NULL)) AS active_users,
               sum(logins) AS login_count,
               sum(failures) AS failed_logins
        FROM {{per_user}}
        GROUP BY event_date, CUBE ({dimensions})
        """,
        per_user=per_user,
    )


def segment_usage(events: DataFrame) -> DataFrame:
    """Aggregate prompts, tokens and cost by the tier, device and country of each session's first successful login."""
    logins = events.filter(f"{event.IS_SUCCESSFUL_LOGIN} AND session_id IS NOT NULL")
    first_logins = first_per_key(
        logins, ["session_id"], [f"{name} NULLS LAST" for name in event.EVENT_ORDER]
    )
    session_segments = checkpoint(
        first_logins.select("session_id", *SEGMENT_DIMENSIONS)
    )
    usage_exprs = {
        "prompts": f"count_if({event.IS_PROMPT})",
        "responses": f"count_if({event.IS_RESPONSE})",
        "input_tokens": clamped_sum_or_zero(event.INPUT_TOKENS),
        "output_tokens": clamped_sum_or_zero(event.OUTPUT_TOKENS),
    }
    usage = (
        events.filter(f"{event.IS_PROMPT} OR {event.IS_RESPONSE}")
        .groupBy("session_id", "user_id")
        .agg(*named_columns(**usage_exprs, cost_micros=total(event.COST_MICROS)))
        .join(session_segments, "session_id", "left")
    )
    return (
        unpivot_dimensions(usage, SEGMENT_DIMENSIONS)
        .groupBy("dimension", "segment")
        .agg(
            *named_columns(
                user_count="count(DISTINCT user_id)",
                **{name: clamped_sum_or_zero(name) for name in usage_exprs},
                cost_usd=micros_to_usd("sum(cost_micros)"),
            )
        )
    )


def tier_history(events: DataFrame) -> DataFrame:
    """Build each user's tier history as contiguous validity periods (SCD Type 2) from successful logins."""
    logins = events.filter(
        f"{event.IS_SUCCESSFUL_LOGIN} AND event_timestamp IS NOT NULL AND subscription_tier IS NOT NULL"
    ).select("user_id", "subscription_tier", *event.EVENT_ORDER)
    skewed_keys = detect_skewed_keys(logins, "user_id")
    tier_changes = apply_ordered_windows(
        logins,
        "user_id",
        event.EVENT_ORDER,
        skewed_keys,
        previous_tier=lag_non_null("subscription_tier"),
        logins_before=sum_preceding("1"),
        all_logins=sum_over_key("1"),
    ).filter("NOT subscription_tier <=> previous_tier")
    periods = apply_ordered_windows(
        tier_changes,
        "user_id",
        event.EVENT_ORDER,
        skewed_keys,
        periods_before=sum_preceding("1"),
        next_change=lead_non_null("struct(event_timestamp, logins_before)"),
    )
    return periods.selectExpr(
        "user_id",
        "periods_before + 1 AS period_no",
        "subscription_tier",
        "previous_tier",
        "event_timestamp AS valid_from",
        "next_change.event_timestamp AS valid_to",
        "coalesce(next_change.logins_before, all_logins) - logins_before AS login_count",
    )


def login_failures(events: DataFrame) -> DataFrame:
    """Count failed logins by client and reason, with affected users and the share of the client's logins."""
    # Keep non-failed logins in one null-status group per client so they count toward its total.
    failure_cols = {
        name: only_if(event.IS_FAILED_LOGIN, name)
        for name in ("login_status", "failure_reason", "user_id")
    }
    status_counts = (
        events.filter(event.IS_LOGIN)
        .select("device_type", "device_os", *named_columns(**failure_cols))
        .groupBy("device_type", "device_os", "login_status", "failure_reason")
        .agg(
            *named_columns(
                failures="count(*)", affected_users="count(DISTINCT user_id)"
            )
        )
    )
    share = percent(
        "failures", "sum(failures) OVER (PARTITION BY device_type, device_os)"
    )
    return status_counts.selectExpr("*", f"{share} AS share_of_logins_pct").filter(
        "login_status IS NOT NULL"
    )


def failed_login_streaks(
    events: DataFrame,
    gap_seconds: int = STREAK_GAP_SECONDS,
    shortest: int = MIN_STREAK_LENGTH,
) -> DataFrame:
    """Find streaks of failed logins per user and flag those closely followed by a successful login.

    A running count of prior successes splits a user's logins into groups that each end in at most
    one success. Within a group, logins in the same ``gap_seconds`` time bucket cannot exceed the
    gap, so they are pre-aggregated and only the buckets are sessionized.
    """
    login_attempts = deduplicate_events(
        events,
        [
            "user_id",
            *event.EVENT_ORDER,
            "login_status",
            f"{event.IS_FAILED_LOGIN} AS failed",
        ],
        f"{event.IS_LOGIN} AND event_timestamp IS NOT NULL AND login_status IS NOT NULL",
    )
    logins = apply_ordered_windows(
        login_attempts,
        "user_id",
        event.EVENT_ORDER,
        detect_skewed_keys(login_attempts, "user_id"),
        successes_before=sum_preceding("int(NOT failed)"),
    )
    group_keys = ["user_id", "successes_before"]
    time_buckets = logins.groupBy(
        *group_keys,
        *named_columns(period=utc.period_number("event_timestamp", gap_seconds)),
    ).agg(
        *named_columns(
            first_event_id=event.earliest_value("event_id"),
            first_at="min(event_timestamp)",
            last_at="max(event_timestamp)",
            last_failure_at=f"max({only_if('failed', 'event_timestamp')})",
            failures="count_if(failed)",
            locked="count_if(login_status = 'locked')",
            succeeded="bool_or(NOT failed)",
        )
    )
    return (
        sessionize(time_buckets, group_keys, "first_at", "last_at", gap_seconds)
        .groupBy(*group_keys, "run_no")
        .agg(
            *named_columns(
                first_event_id="min_by(first_event_id, first_at)",
                started_at="min(first_at)",
                ended_at="max(last_failure_at)",
                attempts="sum(failures)",
                locked_attempts="sum(locked)",
                then_succeeded="bool_or(succeeded)",
            )
        )
        .filter(f"attempts >= {shortest}")
        .drop("successes_before", "run_no")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first successful login."""
    last_week = events.selectExpr(utc.start_of_week("max(event_date)")).scalar()
    active_weeks = (
        events.filter(event.IS_SUCCESSFUL_LOGIN)
        .selectExpr("user_id", f"{utc.start_of_week('event_date')} AS week")
        .distinct()
    )
    # From here on, each user, and then each cohort, has at most one row per calendar week.
    cohorts = (
        active_weeks.selectExpr(
            "week", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
        )
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            *named_columns(active="map_from_entries(collect_list(struct(week, count)))")
        )
    )
    return (
        cohorts.withColumn("last_week", last_week)
        .selectExpr(
            "*",
            "explode(sequence(0, int(datediff(last_week, cohort_week) div 7))) AS weeks_since",
        )
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "active[cohort_week] AS cohort_size",
            "coalesce(active[cohort_week + 7 * weeks_since], 0) AS active_users",
        )
        .selectExpr("*", f"{percent('active_users', 'cohort_size')} AS retention_pct")
    )
