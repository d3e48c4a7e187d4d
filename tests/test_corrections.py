"""Merges, replays, removals and backfills persist across later jobs. Malformed files are synthetic."""

import pytest

from tests.support.events import (
    DAY,
    NEXT_DAY,
    to_event_json,
    create_bronze_df,
    create_df,
    write_landing_files,
    login,
    response,
    create_silver_df,
    values,
)
from tests.support.stores import data_files, is_reconciled
from tokentide.audits.reconcile import ReconciliationError, assert_reconciled
from tokentide.plans import aggregate, merge
from tokentide.plans.aggregate import refresh_gold
from tokentide.plans.amend import backfill_schema
from tokentide.plans.clean import clean
from tokentide.plans.ingest import ingest
from tokentide.plans.load import load, rebuild_days
from tokentide.plans.merge import merge_delivery, read_silver_with_origin
from tokentide.plans.removal import remove_users
from tokentide.plans.replay import replay_quarantine
from tokentide.schema.amendments import NO_AMENDMENTS, Amendments
from tokentide.schema.tables import USERS_SCHEMA


def stop(*_):
    raise InterruptedError


def test_merge_inserts_only_new_events(spark, lake):
    lake.silver.replace(
        create_silver_df(spark, login(event_id="1"), login(event_id=None))
    )
    files_before = data_files(lake.silver.day_folder(DAY))
    conflicting_events = [
        login(event_id=event_id, user_id="bob") for event_id in ("1", None)
    ]
    delivery_df = create_bronze_df(
        spark,
        *conflicting_events,
        login(event_id="1", event_date=NEXT_DAY),
        login(user_id=None),
    )
    for job in (
        lambda: merge_delivery(lake, delivery_df),
        lambda: merge_delivery(lake, delivery_df),
        lambda: clean(lake),
    ):
        job()
        merged_rows = values(lake.silver.read(), "event_date", "event_id", "user_id")
        assert merged_rows == [
            (DAY, None, "ada"),
            (DAY, "1", "ada"),
            (NEXT_DAY, "1", "ada"),
        ]
        assert (lake.rejects.read().count(), lake.additions.read().count()) == (1, 4)
    assert data_files(lake.silver.day_folder(DAY)) == files_before
    assert is_reconciled(lake)


def test_reload_does_not_drop_or_overwrite_merged_events(spark, lake):
    write_landing_files(
        lake.landing.path,
        DAY,
        {
            "m.json": to_event_json(login(event_id="1")),
            "bad.json": to_event_json(login(user_id=None)),
        },
    )
    ingest(lake)
    clean(lake)
    duplicate_event, new_event = (
        login(event_id=event_id, user_id="bob", source_file=f"{event_id}.json")
        for event_id in "12"
    )
    metrics_df = merge_delivery(
        lake,
        create_bronze_df(
            spark,
            duplicate_event,
            new_event,
            login(device_os="dos", source_file="bad.json"),
        ),
    )
    assert values(metrics_df, "metric") == [
        "added_rows",
        "already_present_rows",
        "invalid_rows",
    ]
    merge_delivery(
        lake,
        create_bronze_df(
            spark, login(event_id="1", device_os="dos"), login(event_id="1")
        ),
    )
    assert is_reconciled(lake)

    write_landing_files(
        lake.landing.path,
        DAY,
        {"0.json": to_event_json(login(event_id="2", user_id="latecomer"))},
    )
    ingest(lake)
    clean(lake)
    rows_with_origin = values(
        read_silver_with_origin(lake), "event_id", "user_id", "origin"
    )
    assert rows_with_origin == [("1", "ada", "loaded"), ("2", "bob", "merged")]
    assert values(lake.rejects.read(), "delivery_no") == [None, 1, 2]
    assert is_reconciled(lake)


def test_interrupted_merge_takes_precedence_over_later_merges(spark, lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "admit_additions", stop)
        merge_delivery(
            lake, create_bronze_df(spark, response(event_id="1", source_file=None))
        )
    merge_delivery(lake, create_bronze_df(spark, response(event_id="1", user_id="bob")))
    assert values(lake.silver.read(), "user_id") == ["ada"]
    with pytest.raises(ReconciliationError, match=f"responses on {DAY}"):
        assert_reconciled(lake)
    assert (refresh_gold(lake), refresh_gold(lake)) == ([DAY], [])
    assert_reconciled(lake)


def test_replay_restores_each_event_once(lake):
    stored_json = to_event_json(login(event_id="stored"))
    lost_json = to_event_json(login(event_id="lost"))
    files = {
        "a.json": (stored_json + "#", "already_present"),
        "b.json": (lost_json[:-1], "restored"),
        "c.json": (lost_json + "#", "duplicate"),
        "d.json": (to_event_json(login(user_id=None))[:-1], "invalid"),
        "e.json": (lost_json[:20], "unrepairable"),
    }
    write_landing_files(
        lake.landing.path,
        DAY,
        {"ok.json": stored_json}
        | {name: content for name, (content, _) in files.items()},
    )
    ingest(lake)
    clean(lake)

    outcomes = values(replay_quarantine(lake), "original_filename", "outcome")
    assert outcomes == [(name, outcome) for name, (_, outcome) in files.items()]
    expected_quarantined = [(name, files[name][0]) for name in ("d.json", "e.json")]
    assert (
        values(lake.quarantine.read(), "original_filename", "original_content")
        == expected_quarantined
    )
    assert values(replay_quarantine(lake), "outcome") == ["invalid", "unrepairable"]
    assert values(lake.silver.read(), "event_id") == ["lost", "stored"]
    assert values(lake.rejects.read(), "source_file", "missing_fields") == [
        ("d.json", "user_id")
    ]
    assert is_reconciled(lake)


def test_event_restored_to_day_without_bronze_persists_after_late_arrival(spark, lake):
    write_landing_files(
        lake.landing.path, DAY, {"cut.json": to_event_json(login(event_id="lost"))[:-1]}
    )
    ingest(lake)
    replay_quarantine(lake)
    assert is_reconciled(lake)
    lake.bronze.append(create_bronze_df(spark, login(event_id="late")))
    clean(lake)
    assert values(read_silver_with_origin(lake), "event_id", "origin") == [
        ("late", "loaded"),
        ("lost", "restored"),
    ]
    assert is_reconciled(lake)


def test_removed_user_is_excluded_from_merges_and_rebuilds(spark, lake, monkeypatch):
    lake.bronze.replace(
        create_bronze_df(spark, response(user_id="gone"), response(event_date=NEXT_DAY))
    )
    rebuild_days(lake)
    unaffected_paths = [
        lake.bronze.path,
        lake.silver.day_folder(NEXT_DAY),
        lake.gold["model_perf"].day_folder(NEXT_DAY),
    ]
    files_before = list(map(data_files, unaffected_paths))

    users_df = create_df(
        spark,
        USERS_SCHEMA,
        [{"user_id": user_id} for user_id in ("gone", "gone", "Ada", None)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(aggregate, "write_gold", stop)
        remove_users(lake, users_df)
    assert remove_users(lake, users_df).isEmpty()
    assert values(lake.gold["model_perf"].read(), "event_date") == [NEXT_DAY]
    assert list(map(data_files, unaffected_paths)) == files_before

    assert values(
        merge_delivery(lake, create_bronze_df(spark, login(user_id="gone"))), "metric"
    ) == ["blocked_rows"]
    assert rebuild_days(lake) == [DAY, NEXT_DAY]
    assert (
        values(lake.silver.read(), "user_id")
        == values(lake.gold["user_activity"].read(), "user_id")
        == ["ada"]
    )
    assert is_reconciled(lake)


def test_backfill_rewrites_only_affected_partitions_and_applies_to_later_loads(lake):
    events = [
        login(event_id="1", user_id=None, userId="eve", build="7"),
        login(event_id="2", userId="not needed", build="7a", subscription_tier="beta"),
        login(event_id="3", build=-8, Build=9),
        login(event_id="4", user_id=None, userid="wrong case"),
    ]
    write_landing_files(
        lake.landing.path,
        DAY,
        {f"{event['event_id']}.json": to_event_json(event) for event in events},
    )
    write_landing_files(
        lake.landing.path, NEXT_DAY, {"a.json": to_event_json(login(event_id="5"))}
    )
    load(lake)
    next_day_files = data_files(lake.silver.day_folder(NEXT_DAY))

    change = Amendments(
        {"build": "bigint"}, {"userId": "user_id"}, {"subscription_tier": ["beta"]}
    )
    assert values(backfill_schema(lake, change), "event_id") == ["1", "2"]
    assert data_files(lake.silver.day_folder(NEXT_DAY)) == next_day_files
    assert values(lake.rejects.read(), "event_id") == ["4"]
    assert values(lake.gold["user_activity"].read([DAY]), "user_id", "login_count") == [
        ("ada", 2),
        ("eve", 1),
    ]
    files_before = data_files(lake.silver.path)
    assert (
        backfill_schema(lake, change).isEmpty()
        and data_files(lake.silver.path) == files_before
    )

    clean(lake)
    assert values(lake.current().silver.read(), "event_id", "user_id", "build") == [
        ("1", "eve", 7),
        ("2", "ada", None),
        ("3", "ada", -8),
        ("5", "ada", None),
    ]


@pytest.mark.parametrize(
    "change",
    [
        Amendments(added_fields={"user_id": "string"}),
        Amendments(added_fields={"build": "double"}),
        Amendments(added_fields={"a b": "string"}),
        Amendments(other_names={"id": "event_id"}),
        Amendments(other_names={"session_id": "user_id"}),
        Amendments(added_values={"model_name": ["large"]}),
    ],
)
def test_incompatible_schema_change_is_rejected(change):
    with pytest.raises(ValueError):
        NO_AMENDMENTS.followed_by(Amendments({"build": "bigint"})).followed_by(change)
