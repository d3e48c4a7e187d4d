"""Merges shuffle full rows only for events that need deduplication. All events are synthetic."""

from tests.support.events import (
    create_bronze_df,
    login,
    response,
    create_silver_df,
    values,
)
from tests.support.traffic import (
    BULK_EVENT_COUNT,
    NOISE_BYTES,
    replicate_event,
    measure_shuffle_bytes,
)
from tokentide.plans.merge import merge_delivery
from tokentide.schema.amendments import Amendments


def test_merge_does_not_shuffle_full_rows(spark, lake, configure):
    lake.silver.replace(replicate_event(create_silver_df(spark, response())))
    delivery_df = replicate_event(
        create_bronze_df(spark, response()), first_id=BULK_EVENT_COUNT - 100
    )
    delivery_df = delivery_df.unionByName(
        create_bronze_df(spark, response(event_id=str(BULK_EVENT_COUNT), user_id="bob"))
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    assert (
        0
        < measure_shuffle_bytes(spark, lambda: merge_delivery(lake, delivery_df))
        < BULK_EVENT_COUNT * NOISE_BYTES
    )
    metrics = dict(values(lake.runs.history(), "metric", "metric_value"))
    assert metrics == {
        "added_rows": BULK_EVENT_COUNT - 100,
        "already_present_rows": 100,
        "duplicate_rows": 1,
    }
    assert lake.silver.read().count() == 2 * BULK_EVENT_COUNT - 100
    assert lake.silver.read().filter("user_id = 'bob'").isEmpty()


def test_merge_validates_amended_row_and_stores_raw_row_in_additions(spark, lake):
    lake.amend(Amendments(other_names={"userId": "user_id"}))
    merge_delivery(
        lake,
        create_bronze_df(spark, login(user_id=None, extra_fields='{"userId": "eve"}')),
    )
    assert values(lake.additions.read(), "user_id", "fate") == [(None, "added")]
    assert values(lake.silver.read(), "user_id") == ["eve"]
