"""Migrate archived version 1 events to the version 2 schema."""

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import micros_to_usd
from tokentide.functions.sql import literal, named_columns, only_if
from tokentide.runtime import checkpoint
from tokentide.schema.events import CURRENT_VERSION
from tokentide.schema.legacy import LOGIN_ATTRIBUTES, LEGACY_COLUMNS


def upgrade_events(legacy_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Convert version 1 events to version 2 column names and semantics, dropping exact duplicates.

    Version 1 recorded the prompt category only on the response and did not report cost. Each prompt's
    category is therefore backfilled from its response, and response costs are computed from ``prices``.
    """
    categories = (
        legacy_df.filter(f"{event.IS_RESPONSE} AND prompt_category IS NOT NULL")
        .selectExpr("prompt_event_id AS event_id", "prompt_category")
        .groupBy("event_id")
        .agg(*named_columns(answered_category="min(prompt_category)"))
    )
    columns = {
        name: f"coalesce({', '.join(old_names)})"
        for name, old_names in LEGACY_COLUMNS.items()
    }
    columns.update(
        {name: only_if(event.IS_LOGIN, name) for name in LOGIN_ATTRIBUTES},
        schema_version=literal(CURRENT_VERSION),
        prompt_category=only_if(
            event.IS_PROMPT, "coalesce(answered_category, 'unknown')"
        ),
        estimated_cost_usd=only_if(
            event.IS_RESPONSE,
            micros_to_usd(event.list_price_micros("input_tokens", "output_tokens")),
        ),
        feedback_category="string(NULL)",
    )
    events = legacy_df.distinct()
    is_prompt = f"({event.IS_PROMPT}) IS TRUE"
    prompts = events.filter(is_prompt).join(checkpoint(categories), "event_id", "left")
    other_events = events.filter(f"NOT {is_prompt}")
    return (
        prompts.unionByName(other_events, allowMissingColumns=True)
        .join(prices.withColumnRenamed("model_name", "model_id"), "model_id", "left")
        .select(*named_columns(**columns))
    )
