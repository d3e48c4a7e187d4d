"""Conversation analytics: turns, rollups, idle time and outcome probabilities."""

import numpy as np
from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions import utc
from tokentide.functions.exact import (
    micros_to_usd,
    percent,
    ratio,
    clamped_sum_or_zero,
    total,
    overflow_safe_sum,
)
from tokentide.functions.sql import named_columns, only_if
from tokentide.operators.dedup import deduplicate_events, first_per_key
from tokentide.operators.sequences import (
    detect_skewed_keys,
    lead_non_null,
    lag_non_null,
    apply_ordered_windows,
    sum_preceding,
)
from tokentide.operators.small_tables import create_literal_df

ABANDONED = "abandoned"
_CLOSED_PREFIX = "closed:"

_ORDER_COLUMNS = ("conversation_id", "event_timestamp", "event_id")
_HAS_CONVERSATION_AND_TIMESTAMP = (
    "conversation_id IS NOT NULL AND event_timestamp IS NOT NULL"
)


def conversation_rollup(events: DataFrame) -> DataFrame:
    """Aggregate each conversation's turns, tokens and cost across days and sessions, with its completion status."""
    sum_exprs = {
        "prompts": f"count_if({event.IS_PROMPT})",
        "responses": f"count_if({event.IS_RESPONSE})",
        "failed_responses": f"count_if({event.IS_FAILED_RESPONSE})",
        "feedback_count": f"count_if({event.IS_FEEDBACK})",
        "input_tokens": clamped_sum_or_zero(event.INPUT_TOKENS),
        "output_tokens": clamped_sum_or_zero(event.OUTPUT_TOKENS),
    }
    conversation_events_df = events.filter("conversation_id IS NOT NULL")
    # min() on strings forces a sort aggregate, so pre-aggregate the numeric columns and sort only that result.
    session_totals_df = conversation_events_df.groupBy(
        "conversation_id", "session_id", "user_id"
    ).agg(
        *named_columns(
            **sum_exprs,
            cost=total(event.COST_MICROS),
            first_at="min(event_timestamp)",
            last_at="max(event_timestamp)",
        )
    )
    totals_df = session_totals_df.groupBy("conversation_id").agg(
        *named_columns(
            user_id="min(user_id)",
            session_count="count(DISTINCT session_id)",
            first_event_at="min(first_at)",
            last_event_at="max(last_at)",
            **{name: clamped_sum_or_zero(name) for name in sum_exprs},
            cost_usd=micros_to_usd("sum(cost)"),
        )
    )
    lifecycle_df = conversation_events_df.filter(
        f"{event.IS_START} OR {event.IS_CLOSE}"
    )
    latest_lifecycle_df = first_per_key(
        lifecycle_df,
        ["conversation_id"],
        [f"{name} DESC" for name in event.EVENT_ORDER],
    )
    closed_df = latest_lifecycle_df.filter(event.IS_CLOSE).selectExpr(
        "conversation_id", "true AS completed", "close_reason"
    )
    return totals_df.join(closed_df, "conversation_id", "left").fillna(
        False, ["completed"]
    )


def prompt_response_turns(events: DataFrame) -> DataFrame:
    """Return each prompt with its turn number and the immediately following response, if any.

    No join key links a response to its prompt, so they are matched by order within the conversation.
    """
    messages_df = deduplicate_events(
        events,
        [
            *_ORDER_COLUMNS,
            f"{event.IS_RESPONSE} AS is_response",
            "prompt_category",
            "model_name",
            "status",
        ],
        f"({event.IS_PROMPT} OR {event.IS_RESPONSE}) AND {_HAS_CONVERSATION_AND_TIMESTAMP}",
    )
    windowed_df = apply_ordered_windows(
        messages_df,
        "conversation_id",
        ["event_timestamp", "is_response", "event_id"],
        detect_skewed_keys(messages_df, "conversation_id"),
        prompts_before=sum_preceding("int(NOT is_response)"),
        next_event=lead_non_null(
            "struct(is_response, event_id, event_timestamp, model_name, status)"
        ),
    )
    return (
        windowed_df.filter("NOT is_response")
        .selectExpr("*", f"{only_if('next_event.is_response', 'next_event')} AS answer")
        .selectExpr(
            "event_id AS prompt_event_id",
            "conversation_id",
            "prompts_before + 1 AS turn_no",
            "event_timestamp AS prompted_at",
            "prompt_category",
            "answer.event_id AS response_event_id",
            "answer.model_name",
            "answer.status",
            f"{utc.micros_between('event_timestamp', 'answer.event_timestamp')} div 1000 AS wait_ms",
        )
    )


def resumed_conversations(legacy: DataFrame) -> DataFrame:
    """Compute the daily count of starts that resume a conversation and the average preceding idle time.

    Reads the legacy archive because only version 1 events flag a start as a continuation.
    """
    starts_df = legacy.filter(event.IS_START).distinct()
    timestamps_df = (
        legacy.filter("conversation_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("conversation_id", "ts")
        .agg(*named_columns(resumes=f"bool_or({event.IS_START} AND is_continuation)"))
    )
    idle_gaps_df = (
        apply_ordered_windows(
            timestamps_df,
            "conversation_id",
            ["ts"],
            detect_skewed_keys(legacy, "conversation_id"),
            earlier=lag_non_null("ts"),
        )
        .filter("resumes")
        .selectExpr(
            "conversation_id", "ts", f"{utc.micros_between('earlier', 'ts')} AS pause"
        )
    )
    idle_micros = only_if("is_continuation", "pause")
    return (
        starts_df.join(idle_gaps_df, ["conversation_id", "ts"], "left")
        .groupBy("event_date")
        .agg(
            *named_columns(
                starts="count(*)",
                resumed_starts="count_if(is_continuation)",
                resumed_pct=percent("count_if(is_continuation)", "count(*)"),
                resuming_users=f"count(DISTINCT {only_if('is_continuation', 'user_id')})",
                idle_count=f"count({idle_micros})",
                avg_idle_seconds=f"{ratio(overflow_safe_sum(idle_micros), f'count({idle_micros})')} / {utc.MICROS_PER_SECOND}",
            )
        )
    )


def state_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between conversation states; a final state that is not a close transitions to ``abandoned``."""
    state_expr = f"""CASE WHEN {event.IS_RESPONSE} THEN 'response:' || coalesce(status, 'unknown')
                     WHEN {event.IS_CLOSE} THEN '{_CLOSED_PREFIX}' || coalesce(close_reason, 'unknown')
                     ELSE event_type END"""
    states_df = deduplicate_events(
        events,
        [*_ORDER_COLUMNS, f"{state_expr} AS state"],
        _HAS_CONVERSATION_AND_TIMESTAMP,
    )
    windowed_df = apply_ordered_windows(
        states_df,
        "conversation_id",
        ["event_timestamp", "event_id"],
        detect_skewed_keys(states_df, "conversation_id"),
        next_state=lead_non_null("state"),
    )
    transitions_df = windowed_df.filter(
        f"NOT startswith(state, '{_CLOSED_PREFIX}')"
    ).fillna(ABANDONED, ["next_state"])
    return transitions_df.groupBy("state", "next_state").agg(
        *named_columns(transitions="count(*)")
    )


def conversation_outcome_odds(events: DataFrame) -> DataFrame:
    """Compute the probability of each final outcome from each conversation state.

    Spark counts the transitions. Silver's enums limit the resulting absorbing Markov chain to a few
    states, so it is solved exactly on the driver. Every conversation reaches an outcome, so a solution exists.
    """
    transitions = state_transitions(events).collect()
    states = sorted({transition.state for transition in transitions})
    outcomes = sorted(
        {transition.next_state for transition in transitions}.difference(states)
    )
    state_index = {name: index for index, name in enumerate(states + outcomes)}

    counts = np.zeros((len(states), len(state_index)), dtype=np.int64)
    for transition in transitions:
        counts[state_index[transition.state], state_index[transition.next_state]] = (
            transition.transitions
        )
    totals = counts.sum(axis=1)
    probabilities = np.linalg.solve(
        np.diag(totals) - counts[:, : len(states)], counts[:, len(states) :]
    ).clip(0, 1)
    rows = [
        (state, outcome, int(totals[row]), float(probabilities[row, column]))
        for row, state in enumerate(states)
        for column, outcome in enumerate(outcomes)
    ]
    schema = {
        "state": "string",
        "outcome": "string",
        "transitions": "bigint",
        "probability": "double",
    }
    return create_literal_df(events.sparkSession, schema, rows)
