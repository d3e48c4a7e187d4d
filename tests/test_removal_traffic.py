"""Test that user removal avoids shuffling other users' events. All events are synthetic."""

from tests.support.events import create_df, response, create_silver_df, values
from tests.support.traffic import (
    BULK_EVENT_COUNT,
    NOISE_BYTES,
    replicate_event,
    measure_shuffle_bytes,
)
from tokentide.plans.removal import remove_users
from tokentide.schema.tables import USERS_SCHEMA
from tokentide.sources import register


def test_user_removal_does_not_shuffle_full_rows(spark, lake, configure):
    lake.silver.replace(replicate_event(create_silver_df(spark, response())))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    users_df = create_df(spark, USERS_SCHEMA, [{"user_id": "7"}])
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: remove_users(lake, users_df))
        < BULK_EVENT_COUNT * NOISE_BYTES / 10
    )
    assert lake.silver.read().count() == BULK_EVENT_COUNT - BULK_EVENT_COUNT // 100
    assert lake.silver.read().filter("user_id = '7'").isEmpty()


def test_user_exclusion_uses_shuffle_join_above_broadcast_limit(
    spark, lake, configure, monkeypatch, capsys
):
    monkeypatch.setattr(register, "_MOST_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lake.removed_users.add(create_df(spark, USERS_SCHEMA, [{"user_id": "gone"}]))
    filtered_df = lake.removed_users.exclude(
        create_silver_df(spark, response(), response(user_id="gone"))
    )
    filtered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert values(filtered_df, "user_id") == ["ada"]
