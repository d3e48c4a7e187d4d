"""User feedback metrics by model and prompt category."""

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import percent, ratio, total
from tokentide.functions.sql import literal, named_columns, only_if
from tokentide.operators.dedup import deduplicate_events
from tokentide.operators.ridge import fit_item_offsets
from tokentide.operators.sequences import (
    detect_skewed_keys,
    lag_non_null,
    apply_ordered_windows,
)
from tokentide.runtime import checkpoint
from tokentide.schema.events import MAX_RATING, MIN_RATING

OFFSET_PENALTY = 5.0

_FEEDBACK_AGGREGATES = {
    "feedback_count": "count(*)",
    "rating_count": "count(rating)",
    "negative_count": f"count_if(rating <= {event.MAX_NEGATIVE_RATING})",
    "rating_sum": "sum(rating)",
}


def get_responses_and_feedback(
    events: DataFrame, *columns: str, also: str = "false"
) -> DataFrame:
    """Return deduplicated response and feedback events with their IDs, nullable ``rating`` and ``columns``.

    ``also`` is a SQL predicate that selects additional events to include.
    """
    select_exprs = [
        "event_id",
        "event_type",
        "response_id",
        f"{event.RATING} AS rating",
        *columns,
    ]
    return deduplicate_events(
        events, select_exprs, f"{event.IS_RESPONSE} OR {event.IS_FEEDBACK} OR {also}"
    )


def aggregate_feedback_per_response(deduped_df: DataFrame) -> DataFrame:
    """Aggregate feedback to one row per response ``event_id`` to avoid join fan-out."""
    feedback_df = deduped_df.filter(event.IS_FEEDBACK)
    return feedback_df.groupBy(*named_columns(event_id="response_id")).agg(
        *named_columns(**_FEEDBACK_AGGREGATES)
    )


def feedback_by_model(events: DataFrame) -> DataFrame:
    """Compute the feedback rate and average rating of each model's responses."""
    deduped_df = get_responses_and_feedback(events, "model_name")
    return (
        deduped_df.filter(event.IS_RESPONSE)
        .join(aggregate_feedback_per_response(deduped_df), "event_id", "left")
        .groupBy("model_name")
        .agg(
            *named_columns(
                responses="count(*)",
                responses_with_feedback="count(feedback_count)",
                feedback_rate_pct=percent("count(feedback_count)", "count(*)"),
                feedback_count=total("feedback_count"),
                rating_count=total("rating_count"),
                avg_rating=ratio("sum(rating_sum)", "sum(rating_count)"),
            )
        )
    )


def feedback_by_prompt_category(events: DataFrame) -> DataFrame:
    """Aggregate feedback by the category of the latest prompt at or before the rated response.

    Prompts and rated responses are unioned and ordered within each conversation, then the category
    is forward-filled. This avoids joining each response to every earlier prompt.
    """
    deduped_df = get_responses_and_feedback(
        events,
        "conversation_id",
        "event_timestamp",
        "prompt_category",
        also=event.IS_PROMPT,
    )
    order_exprs = [
        "conversation_id",
        "event_timestamp",
        f"{event.IS_RESPONSE} AS is_response",
        "event_id",
    ]
    prompts_df = deduped_df.filter(
        f"{event.IS_PROMPT} AND conversation_id IS NOT NULL AND event_timestamp IS NOT NULL"
    )
    responses_df = deduped_df.filter(event.IS_RESPONSE).selectExpr(*order_exprs)
    rated_df = responses_df.join(
        aggregate_feedback_per_response(deduped_df), "event_id"
    )
    with_prompt_df = apply_ordered_windows(
        prompts_df.selectExpr(*order_exprs, "prompt_category").unionByName(
            rated_df, allowMissingColumns=True
        ),
        "conversation_id",
        ["event_timestamp", "is_response", "event_id"],
        detect_skewed_keys(deduped_df, "conversation_id"),
        prompt=lag_non_null(only_if("NOT is_response", "struct(prompt_category)")),
    )
    return (
        with_prompt_df.filter("is_response")
        .groupBy("prompt.prompt_category")
        .agg(
            *named_columns(
                feedback_count="sum(feedback_count)",
                rating_count="sum(rating_count)",
                negative_count="sum(negative_count)",
                avg_rating=ratio("sum(rating_sum)", "sum(rating_count)"),
            )
        )
    )


def rater_adjusted_scores(
    events: DataFrame, penalty: float = OFFSET_PENALTY
) -> DataFrame:
    """Compute each model's mean rating and its rating adjusted for rater bias.

    A rating is modelled as the global mean plus a user offset and a model offset.
    The ridge penalty shrinks users and models with few ratings towards the mean.
    """
    deduped_df = get_responses_and_feedback(events, "user_id", "model_name")
    ratings_df = (
        deduped_df.filter(
            f"{event.IS_FEEDBACK} AND rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
        )
        .groupBy("response_id", "user_id")
        .agg(*named_columns(n="count(*)", rating_sum="sum(rating)"))
    )
    responses_df = deduped_df.filter(f"{event.IS_RESPONSE} AND model_name IS NOT NULL")
    rater_item_df = checkpoint(
        ratings_df.join(
            responses_df.selectExpr("event_id AS response_id", "model_name"),
            "response_id",
        )
        .groupBy(*named_columns(rater="user_id", item="model_name"))
        .agg(*named_columns(n="sum(n)", rating_sum="sum(rating_sum)"))
    )
    global_mean = f"double({literal(rater_item_df.selectExpr(ratio('sum(rating_sum)', 'sum(n)')).first()[0])})"
    offsets_df = fit_item_offsets(
        rater_item_df.selectExpr("*", f"rating_sum - n * {global_mean} AS excess"),
        penalty,
    )
    model_stats_df = rater_item_df.groupBy("item").agg(
        *named_columns(
            rating_count="sum(n)",
            rater_count="count(*)",
            avg_rating=ratio("sum(rating_sum)", "sum(n)"),
        )
    )
    return model_stats_df.join(offsets_df, "item").selectExpr(
        "item AS model_name",
        "rating_count",
        "rater_count",
        "avg_rating",
        f"{global_mean} + offset AS adjusted_rating",
    )
