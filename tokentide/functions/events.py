"""Predicates and metric expressions over cleaned events, shared by all jobs."""

from tokentide.functions.exact import usd_to_micros
from tokentide.functions.sql import only_if
from tokentide.schema.events import (
    CLOSE,
    FEEDBACK,
    MAX_RATING,
    LOGIN,
    MIN_RATING,
    PROMPT,
    RESPONSE,
    START,
)

IS_LOGIN = f"event_type = '{LOGIN}'"
IS_START = f"event_type = '{START}'"
IS_PROMPT = f"event_type = '{PROMPT}'"
IS_RESPONSE = f"event_type = '{RESPONSE}'"
IS_FEEDBACK = f"event_type = '{FEEDBACK}'"
IS_CLOSE = f"event_type = '{CLOSE}'"

IS_SUCCESSFUL_LOGIN = f"({IS_LOGIN} AND login_status = 'success')"
IS_FAILED_LOGIN = f"({IS_LOGIN} AND login_status != 'success')"
IS_SUCCESSFUL_RESPONSE = f"({IS_RESPONSE} AND status = 'success')"
IS_FAILED_RESPONSE = f"({IS_RESPONSE} AND status != 'success')"

# Usage is billed on responses only; prompts also carry a token count, which must not be double-counted.
INPUT_TOKENS = only_if(IS_RESPONSE, "prompt_token_count")
OUTPUT_TOKENS = only_if(IS_RESPONSE, "response_token_count")
COST_MICROS = only_if(IS_RESPONSE, usd_to_micros("estimated_cost_usd"))

# Use the star rating if present; otherwise map thumbs up/down to the maximum/minimum rating.
RATING = (
    "coalesce(rating_value, CASE feedback_type"
    f" WHEN 'thumbs_up' THEN {MAX_RATING} WHEN 'thumbs_down' THEN {MIN_RATING} END)"
)
MAX_NEGATIVE_RATING = 2

# Deterministic sort order for stored events: by timestamp, with the table's key breaking ties. Nulls sort first.
EVENT_ORDER = ("event_timestamp", "event_id", "event_date")


def latest(value: str, condition: str = "true") -> str:
    """Build an aggregate that returns ``value`` from the latest event matching ``condition``."""
    return f"max_by({value}, {_sort_key_if(condition)})"


def earliest_value(value: str, condition: str = "true") -> str:
    """Build an aggregate that returns ``value`` from the earliest event matching ``condition``."""
    return f"min_by({value}, {_sort_key_if(condition)})"


def list_price_micros(input_tokens: str, output_tokens: str) -> str:
    """Compute a response's list price in microdollars. The row must be joined to its model's rates."""
    unscaled_cost = " + ".join(
        f"CAST({tokens} AS DECIMAL(19, 0)) * CAST({usd_to_micros(rate)} AS DECIMAL(14, 0))"
        for tokens, rate in (
            (input_tokens, "input_usd_per_1k"),
            (output_tokens, "output_usd_per_1k"),
        )
    )
    return f"round(({unscaled_cost}) * 0.001, 0)"


def _sort_key_if(condition: str) -> str:
    return only_if(condition, f"struct({', '.join(EVENT_ORDER)})")
