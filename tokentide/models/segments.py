"""Segment users by prompt count, length, category and cost."""

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import micros_to_usd, ratio, total
from tokentide.functions.sql import named_columns, only_if
from tokentide.models.fitting import (
    log_size,
    standardise_features,
    with_cluster,
    with_features,
)
from tokentide.runtime import checkpoint

DEFAULT_SEGMENTS = 4

# Log-scale count, length and cost so that the most active account does not form its own cluster.
_FEATURES = (
    *map(log_size, ("prompts", "avg_prompt_chars", "cost_usd")),
    "coding_share",
    "conversation_share",
)


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Aggregate usage features for each user with at least one prompt."""
    prompt_count = f"count_if({event.IS_PROMPT})"
    category_shares = {
        f"{category}_share": ratio(
            f"count_if({event.IS_PROMPT} AND prompt_category = '{category}')",
            prompt_count,
        )
        for category in ("coding", "conversation")
    }
    profiles = events.groupBy("user_id").agg(
        *named_columns(
            prompts=prompt_count,
            avg_prompt_chars=f"coalesce(avg({only_if(event.IS_PROMPT, 'prompt_char_count')}), 0)",
            **category_shares,
            cost_usd=micros_to_usd(total(event.COST_MICROS)),
        )
    )
    return profiles.filter("prompts > 0")


def user_segments(events: DataFrame, segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Return user profiles with a ``segment`` assigned by k-means on the standardised features."""
    profiles = checkpoint(build_user_profiles(events))
    return with_cluster(
        with_features(profiles, standardise_features(profiles, _FEATURES)),
        segments,
        "segment",
    )
