"""Generate valid synthetic Silver data with skew and edge cases.

A third of the user, session and conversation IDs are a single hot key. Timestamps use coarse
intervals, so they tie and hit every gap threshold exactly. Event IDs repeat across dates, even with
a different event type, and any field except ``event_date``, ``event_type`` and ``user_id`` can be null.
"""

import random
from datetime import timedelta

from tests.support.events import event
from tokentide.schema.events import ENUMS, EVENT_TYPES

_NON_NULL_COLUMNS = ("event_date", "event_type", "user_id")


def generate_messy_events(num_events: int = 3_000, seed: int = 7) -> list[dict]:
    """Generate about ``num_events`` rows, deduplicated by ``event_date`` and ``event_id``."""
    rng = random.Random(seed)
    rows_by_key = {}
    for _ in range(num_events):
        row = _generate_random_event(rng, num_events)
        rows_by_key[row["event_date"], row["event_id"]] = row
    return list(rows_by_key.values())


def _generate_random_event(rng: random.Random, num_events: int) -> dict:
    def sample_skewed_key(cardinality: int) -> str:
        return "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(cardinality)}"

    offset_seconds = (
        rng.choice([0, 1, 2, 3, 4, 5, 8, 15]) * 86_400 + rng.choice([0, 4, 11]) * 3_600
    )
    row = event(
        rng.choices(EVENT_TYPES, [3, 1, 3, 5, 2, 1])[0],
        at=offset_seconds + rng.randrange(16) * 300,
    )
    latency_ms = rng.choice([-5, 0, 499, 500, 1499, 1500, 90_000, *range(100, 140)])
    overrides = {
        **{
            name: rng.choice(allowed)
            for name, allowed in ENUMS.items()
            if name != "event_type"
        },
        "event_id": f"e{rng.randrange(num_events * 3)}",
        "event_date": row["event_date"]
        + timedelta(days=rng.choice([0] * 12 + [-1, 1, 3, 4])),
        "user_id": sample_skewed_key(12),
        "session_id": sample_skewed_key(300),
        "conversation_id": sample_skewed_key(900),
        "response_id": f"e{rng.choice([rng.randrange(20), rng.randrange(num_events * 3)])}",
        "login_status": rng.choice(["success", "failure", "locked"]),
        "status": rng.choice(["success"] * 6 + ["error", "timeout", "rate_limited"]),
        "model_name": rng.choice(
            ["small", "Small", "small ", "", "größer", "it's ${odd}\\"]
        ),
        "country_code": rng.choice(["NZ", "nz", ""]),
        "server_region": rng.choice(["east", "west"]),
        "total_latency_ms": latency_ms,
        "time_to_first_token_ms": rng.randrange(90),
        "estimated_cost_usd": rng.choice([0.0, 0.000001, 0.00005, 0.25, 1.005]),
        "rating_value": rng.choice([None, 0, 1, 2, 3, 4, 5, 9]),
        "turn_count": rng.randrange(3),
    }
    row.update({name: value for name, value in overrides.items() if name in row})
    return {
        name: None if name not in _NON_NULL_COLUMNS and rng.random() < 0.04 else value
        for name, value in row.items()
    }
