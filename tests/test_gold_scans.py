"""The small Gold tables share one scan of Silver. All events are synthetic."""

import pytest

from tests.support.events import (
    NEXT_DAY,
    close,
    feedback,
    create_df,
    login,
    prompt,
    response,
    create_silver_df,
    start,
    values,
)
from tests.support.traffic import BULK_EVENT_COUNT, replicate_event, measure_rows_read
from tokentide.layers.gold import GOLD_TABLES, compute_subtotals
from tokentide.plans.removal import remove_users
from tokentide.runtime import stored
from tokentide.schema.tables import USERS_SCHEMA

MAX_BIGINT = 2**63 - 1

EXPECTED = {
    "conversation_stats": [
        (0, 0, None, None, None, None, None),
        (1, 4, 1.3, 3, None, None, 75.0),
    ],
    "prompt_analytics": [
        (None, 1, None, None, None, None),
        ("math", 3, 1.5, 2, float(MAX_BIGINT), MAX_BIGINT),
    ],
    "feedback_summary": [
        (None, 1, None, 0, 0, 0, 0, 0),
        ("star_rating", 4, 2.33, 0, 0, 0, 0, 2),
    ],
    "feedback_categories": [("", 3, 5.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_subtotals_match_direct_aggregation_with_nulls_duplicates_and_large_values(
    spark, name
):
    events_df = create_silver_df(
        spark,
        login(event_date=NEXT_DAY),
        start(turn_count=99),
        *(
            close(turn_count=turns, conversation_duration_seconds=None)
            for turns in (3, 3, None)
        ),
        close(turn_count=-2, conversation_duration_seconds=None, close_reason=None),
        *(
            prompt(
                event_id="1",
                prompt_char_count=char_count,
                prompt_token_count=MAX_BIGINT,
            )
            for char_count in (1, 2, None)
        ),
        prompt(prompt_category=None, prompt_char_count=None, prompt_token_count=None),
        *(
            feedback(rating_value=rating, feedback_category="")
            for rating in (5, 5, None)
        ),
        feedback(rating_value=-3),
        feedback(feedback_type=None),
        feedback(event_type=None, rating_value=1),
    )
    for input_df in (events_df, stored(compute_subtotals(events_df))):
        gold_df = GOLD_TABLES[name].build(input_df).drop("event_date")
        assert values(gold_df, *gold_df.columns) == EXPECTED[name]


def test_user_removal_scans_silver_twice_plus_four_times_for_gold(spark, lake):
    templates_df = create_silver_df(
        spark, login(), prompt(), response(), feedback(feedback_category="accuracy")
    )
    lake.silver.replace(replicate_event(templates_df))
    users_df = create_df(spark, USERS_SCHEMA, [{"user_id": "7"}])
    assert (
        measure_rows_read(spark, lambda: remove_users(lake, users_df))
        < 6.5 * templates_df.count() * BULK_EVENT_COUNT
    )
    assert values(lake.gold["feedback_categories"].read(), "count") == [
        BULK_EVENT_COUNT - BULK_EVENT_COUNT // 100
    ]
