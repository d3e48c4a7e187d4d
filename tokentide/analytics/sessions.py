"""Session analytics: funnel conversion, threads of linked sessions and peak concurrency."""

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions import utc
from tokentide.functions.exact import percent
from tokentide.functions.sql import literal_list, named_columns, only_if
from tokentide.operators.components import connected_components
from tokentide.operators.sequences import detect_skewed_keys, slice_skewed_keys
from tokentide.runtime import checkpoint

FUNNEL_STAGES = {
    "login": event.IS_SUCCESSFUL_LOGIN,
    "start": event.IS_START,
    "prompt": event.IS_PROMPT,
    "answer": event.IS_SUCCESSFUL_RESPONSE,
    "feedback": event.IS_FEEDBACK,
}
_STAGE_NUMBERS = range(1, len(FUNNEL_STAGES) + 1)
_MOST_STEPS_PER_SLICE = 1_000_000


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per tier that reach each stage from login to feedback, in order and without skipping any."""
    sessions = _get_last_funnel_stage(events).filter("reached > 0")
    count_exprs = ", ".join(f"count_if(reached >= {stage})" for stage in _STAGE_NUMBERS)
    return (
        sessions.groupBy("subscription_tier")
        .agg(*named_columns(counts=f"array({count_exprs})"))
        .selectExpr(
            "*",
            f"posexplode(array({literal_list(FUNNEL_STAGES)})) AS (position, stage)",
        )
        .selectExpr(
            "subscription_tier",
            "position + 1 AS stage_no",
            "stage",
            "counts[position] AS session_count",
            f"{percent('counts[position]', 'get(counts, position - 1)')} AS conversion_pct",
        )
    )


def _get_last_funnel_stage(events: DataFrame) -> DataFrame:
    """Return each session's tier and the last funnel stage it ``reached``.

    A session's stage numbers are collected into an array and reduced in time order. Skewed
    sessions are sliced first to bound the array size. A slice's entry stage depends on earlier
    slices, so each slice maps every possible entry stage to an exit stage, and these transitions
    are then applied in slice order.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN {stage}"
        for stage, condition in zip(_STAGE_NUMBERS, FUNNEL_STAGES.values())
    )
    steps = (
        events.filter("session_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .selectExpr(
            "session_id",
            "subscription_tier",
            *event.EVENT_ORDER,
            f"CASE {when_clauses} END AS stage",
        )
        .filter("stage IS NOT NULL")
    )
    order_by = ["event_timestamp", "stage", "event_id"]
    sliced = slice_skewed_keys(
        steps,
        "session_id",
        order_by,
        detect_skewed_keys(steps, "session_id"),
        _MOST_STEPS_PER_SLICE,
    )

    # Pack the timestamp and stage into one sortable integer, with the stage as its last digit.
    login_struct = only_if(
        "stage = 1", f"struct({', '.join(event.EVENT_ORDER)}, subscription_tier)"
    )
    slices = sliced.groupBy("session_id", "slice_no").agg(
        *named_columns(
            login=f"min({login_struct})",
            steps="sort_array(collect_list(unix_micros(event_timestamp) * 10 + stage))",
        )
    )
    exit_stage = "aggregate(steps, entered, (stage, step) -> IF(pmod(step, 10) = stage + 1, stage + 1, stage))"
    entry_stages = f"sequence(0, IF(slice_no = 0, 0, {len(FUNNEL_STAGES)}))"
    transitions = f"sort_array(collect_list(struct(slice_no, transform({entry_stages}, entered -> {exit_stage}) AS leads_to)))"
    return slices.groupBy("session_id").agg(
        *named_columns(
            subscription_tier="min(login).subscription_tier",
            reached=f"aggregate({transitions}, 0, (stage, note) -> note.leads_to[stage])",
        )
    )


def session_threads(events: DataFrame) -> DataFrame:
    """Group sessions into threads: connected components of sessions that share a conversation.

    Each conversation links its sessions only to its anchor, the minimum session ID. This yields
    the same components as adding an edge for every pair.
    """
    session_conversations = checkpoint(
        events.filter("session_id IS NOT NULL")
        .select("session_id", "conversation_id")
        .distinct()
    )
    memberships = session_conversations.filter("conversation_id IS NOT NULL")
    anchors = checkpoint(
        memberships.groupBy("conversation_id").agg(
            *named_columns(anchor="min(session_id)")
        )
    )
    edges = memberships.join(anchors, "conversation_id").selectExpr(
        "session_id AS node", "anchor AS other"
    )
    components = connected_components(edges).withColumnRenamed("node", "session_id")

    # Attribute each conversation to its anchor session so it is counted only once in its thread.
    sessions = checkpoint(
        session_conversations.selectExpr("session_id", "0 AS anchored")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("session_id")
        .agg(*named_columns(anchored="sum(anchored)"))
        .join(components, "session_id", "left")
        .selectExpr("session_id", "coalesce(root, session_id) AS thread_id", "anchored")
    )
    size_exprs = {
        "thread_sessions": "count(*)",
        "thread_conversations": "sum(anchored)",
    }
    threads = checkpoint(
        sessions.groupBy("thread_id").agg(*named_columns(**size_exprs))
    )
    return sessions.join(threads, "thread_id").select(
        "session_id", "thread_id", *size_exprs
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Count open, started and peak concurrent sessions for every hour with an open session.

    A session is open from its first event to its last; feedback is excluded because it can arrive
    days later. The sweep line over starts and ends is aggregated by second, then by hour, so each
    window sorts only the timestamps in one second, the seconds in one hour or the hourly rows.
    """
    session_events = events.filter(
        f"session_id IS NOT NULL AND event_timestamp IS NOT NULL AND NOT {event.IS_FEEDBACK}"
    )
    deltas = (
        session_events.groupBy("session_id")
        .agg(
            *named_columns(opened="min(event_timestamp)", closed="max(event_timestamp)")
        )
        .selectExpr("stack(2, opened, 1, closed, -1) AS (since, step)")
        .groupBy("since")
        .agg(
            *named_columns(
                started="count_if(step > 0)", net="sum(step)", peak="count_if(step > 0)"
            )
        )
    )
    hourly = _merge_spans_by_period(
        _merge_spans_by_period(deltas, 1), utc.SECONDS_PER_HOUR
    ).selectExpr(
        "*",
        "sum(net) OVER (ORDER BY since) - net AS carried_in",
        "unix_seconds(since) AS this_hour",
        "unix_seconds(lead(since) OVER (ORDER BY since)) AS next_hour",
    )
    # Forward-fill open sessions until the next hour in which a session starts or ends.
    fill_end = (
        f"IF(carried_in + net > 0, next_hour - {utc.SECONDS_PER_HOUR}, this_hour)"
    )
    return hourly.selectExpr(
        "*", f"explode(sequence(this_hour, {fill_end}, {utc.SECONDS_PER_HOUR})) AS hour"
    ).selectExpr(
        "timestamp_seconds(hour) AS hour_start",
        "carried_in + IF(hour = this_hour, started, net) AS open_sessions",
        "IF(hour = this_hour, started, 0) AS started_sessions",
        "carried_in + IF(hour = this_hour, peak, net) AS peak_sessions",
    )


def _merge_spans_by_period(spans: DataFrame, seconds: int) -> DataFrame:
    """Merge spans into tumbling windows. ``net`` and ``peak`` are relative to the concurrency at a span's start."""
    period_start = (
        f"timestamp_seconds({utc.period_number('since', seconds)} * {seconds})"
    )
    return (
        spans.selectExpr("*", f"{period_start} AS period")
        .selectExpr(
            "*",
            "sum(net) OVER (PARTITION BY period ORDER BY since) - net AS opening_level",
        )
        .groupBy("period")
        .agg(
            *named_columns(
                started="sum(started)", net="sum(net)", peak="max(opening_level + peak)"
            )
        )
        .withColumnRenamed("period", "since")
    )
