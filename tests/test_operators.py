"""Test generic operators against brute-force results on skewed data (one key holds a third of the rows)."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support.events import create_df, collect_records, values
from tokentide.operators import sequences
from tokentide.operators.components import connected_components
from tokentide.operators.quantiles import (
    LOWER_MEDIAN,
    ceiling_position,
    exact_quantiles,
    nearest_position,
)
from tokentide.operators.ridge import fit_item_offsets
from tokentide.operators.sequences import (
    detect_skewed_keys,
    lead_non_null,
    sum_over_key,
    lag_non_null,
    apply_ordered_windows,
    sum_preceding,
)


@pytest.fixture
def sequence(spark):
    rng = random.Random(1)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(900)]
    rows = [
        {"key": key, "at": 5, "id": n, "mark": rng.choice([n] + [None] * 30)}
        for n, key in enumerate(keys)
    ]
    return create_df(
        spark, {"key": "string", "at": "bigint", "id": "bigint", "mark": "bigint"}, rows
    )


@pytest.mark.parametrize("sliced", ["none", "crowded", "all"])
def test_slicing_preserves_window_results(sequence, crowded, sliced):
    skew_condition = {
        "none": None,
        "crowded": detect_skewed_keys(sequence, "key"),
        "all": "true",
    }[sliced]
    window_functions = {
        "last": lag_non_null("mark"),
        "next": lead_non_null("mark"),
        "ids": sum_preceding("id"),
        "size": sum_over_key("1"),
    }
    rows = sorted(
        collect_records(
            apply_ordered_windows(
                sequence, "key", ["at", "id"], skew_condition, **window_functions
            )
        ),
        key=lambda row: row["id"],
    )
    assert len(rows) == 900
    for row in rows:
        partition_rows = [other for other in rows if other["key"] == row["key"]]
        marks = [other["mark"] for other in partition_rows if other["mark"] is not None]
        assert row["last"] == max(
            (mark for mark in marks if mark < row["id"]), default=None
        )
        assert row["next"] == min(
            (mark for mark in marks if mark > row["id"]), default=None
        )
        assert row["ids"] == sum(
            other["id"] for other in partition_rows if other["id"] < row["id"]
        )
        assert row["size"] == len(partition_rows)


def test_skewed_key_is_sliced_despite_identical_timestamps(sequence, crowded):
    sliced_df = sequences.slice_skewed_keys(
        sequence, "key", ["at", "id"], detect_skewed_keys(sequence, "key")
    )
    slice_sizes = Counter(values(sliced_df, "key", "slice_no"))
    assert max(slice_sizes.values()) < 150
    assert {key for key, slice_no in slice_sizes if slice_no} == {"hot", None}


def test_range_slices_preserve_order_and_respect_row_limit(sequence, crowded):
    sliced_df = sequences.assign_range_slices(
        sequence.repartition(3), ["id"], most_rows=25
    )
    slice_numbers = [slice_no for _, slice_no in values(sliced_df, "id", "slice_no")]
    assert (
        slice_numbers == sorted(slice_numbers)
        and max(Counter(slice_numbers).values()) == 25
    )


def test_all_keys_are_sliced_when_skewed_key_limit_is_exceeded(
    sequence, crowded, monkeypatch
):
    monkeypatch.setattr(sequences, "_MOST_LISTED_KEYS", 1)
    monkeypatch.setattr(sequences, "_MOST_ROWS_PER_TASK", 100)
    assert detect_skewed_keys(sequence, "key") == "true"


def test_exact_quantiles_match_sorted_values(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(-20, 60) for _ in range(size))
        for size in range(1, 70)
    }
    rows = [
        {"size": size, "ms": ms}
        for size, latencies in {0: [], **groups}.items()
        for ms in [*latencies, None]
    ]
    positions = {
        "nearest": nearest_position(95),
        "covering": ceiling_position(95),
        "median": LOWER_MEDIAN,
    }
    latencies_df = create_df(spark, {"size": "bigint", "ms": "bigint"}, rows)
    result_df = exact_quantiles(
        latencies_df, ["size"], "ms", positions, {"n": "count(*)"}
    )
    expected = [
        (
            n,
            ms[((n - 1) * 19 + 10) // 20],
            np.quantile(ms, 0.95, method="inverted_cdf"),
            ms[(n - 1) // 2],
            n + 1,
        )
        for n, ms in groups.items()
    ]
    assert values(result_df, "size", *positions, "n") == [
        (0, None, None, None, 1),
        *expected,
    ]


def test_connected_components_handles_chain_star_and_ring_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 1_000)
    chain = nodes[:600]
    star = nodes[600:990]
    ring = nodes[990:]
    pairs = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges_df = create_df(
        spark,
        {"node": "bigint", "other": "bigint"},
        [{"node": a, "other": b} for a, b in pairs * 2],
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )
    assert values(connected_components(edges_df), "node", "root") == expected


@pytest.mark.parametrize("count", [4, 70])
def test_ridge_offsets_match_closed_form_solution(spark, count):
    rng = np.random.default_rng(4)
    raters = np.minimum(rng.integers(0, 45, 400), 30)
    items = np.arange(400) % count
    noise = rng.normal(size=400)
    design_matrix = np.hstack([np.eye(31)[raters], np.eye(count)[items]])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(31 + count),
        design_matrix.T @ (noise + items),
    )[31:]

    rows = [
        {"rater": str(r), "item": f"{i:02}", "excess": e + i}
        for r, i, e in zip(raters, items, noise)
    ]
    observations_df = create_df(
        spark, {"rater": "string", "item": "string", "excess": "double"}, rows
    )
    rater_item_df = observations_df.groupBy("rater", "item").agg(
        {"*": "count", "excess": "sum"}
    )
    rater_item_df = rater_item_df.withColumnsRenamed(
        {"count(1)": "n", "sum(excess)": "excess"}
    )
    offsets = [
        offset
        for _, offset in values(fit_item_offsets(rater_item_df, 5.0), "item", "offset")
    ]
    assert offsets == pytest.approx(expected, abs=1e-9)
