"""Test that resharding preserves all rows, balances shards by byte size and minimizes data movement."""

import re
from collections import Counter, defaultdict
from itertools import product
from random import Random
from uuid import UUID

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_docs_df,
    with_conflicting_columns,
)
from tokentide.llm.min_cost_flow import solve_min_cost_flow
from tokentide.llm.sharding import ShardedCorpus, plan_transfers, write_shards


def size_of(row):
    return len((row.text or "").encode()) + 1


def shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += size_of(row)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_reshard_increases_and_decreases_shard_count(spark, tmp_path):
    rng = Random(0)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(3000)]
    corpus = list(enumerate(texts + texts[:300]))
    root = str(tmp_path / "the corpus")
    three_shards = write_shards(create_docs_df(spark, corpus), root, shards=3)
    four_shards = three_shards.reshard(three_shards.equal_capacities(4))

    rows_before = sorted(three_shards.read().collect())
    rows_after = sorted(four_shards.read().collect())
    assert [row[:2] for row in rows_after] == corpus
    assert shard_sizes(rows_after) == pytest.approx(
        three_shards.equal_capacities(4), rel=0.01
    )
    assert len({(row.text, row.shard) for row in rows_after}) == len(set(texts))
    moved_rows = [
        new for old, new in zip(rows_before, rows_after) if old.shard != new.shard
    ]
    assert {row.shard for row in moved_rows} == {3}
    assert sorted(four_shards.read(shard=3).collect()) == moved_rows

    old_files, new_files = (
        set(version.read().inputFiles()) for version in (three_shards, four_shards)
    )
    assert len(old_files & new_files) > len(old_files) / 2

    total_bytes = sum(map(size_of, rows_after))
    four_shards.reshard([total_bytes // 4, total_bytes - total_bytes // 4])
    two_shards = ShardedCorpus.latest(spark, root)
    assert two_shards.version == 2
    assert shard_sizes(two_shards.read().collect()) == pytest.approx(
        [total_bytes / 4, 3 * total_bytes / 4], rel=0.01
    )


def test_reshard_handles_edge_cases_and_skewed_text(spark, tmp_path):
    rng = Random(1)
    corpus = [
        (doc_id, generate_text(rng, 50) if doc_id % 3 else "hot " * 75)
        for doc_id in range(3000)
    ]
    corpus += [
        (doc_id, text) for doc_id in (7, 7, None) for text in EDGE_CASE_TEXTS[:-1]
    ]
    sharded = write_shards(
        with_conflicting_columns(create_docs_df(spark, corpus)), str(tmp_path), shards=2
    )
    rows = sharded.reshard(sharded.equal_capacities(8)).read().collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(corpus)
    assert {row.block for row in rows} == {"extra"}
    assert shard_sizes(rows) == pytest.approx(sharded.equal_capacities(8), rel=0.02)


@pytest.mark.parametrize("corpus", [[], [(1, EDGE_CASE_TEXTS[-1])]])
def test_reshard_handles_empty_input_and_single_long_document(spark, tmp_path, corpus):
    sharded = write_shards(create_docs_df(spark, corpus), str(tmp_path), shards=2)
    assert (
        sharded.reshard(sharded.equal_capacities(3))
        .read()
        .select("doc_id", "text")
        .collect()
        == corpus
    )


def test_each_file_is_written_by_its_own_task_after_one_shuffle(spark, tmp_path):
    sharded = write_shards(
        create_docs_df(spark, [(doc_id, str(doc_id)) for doc_id in range(500)]),
        str(tmp_path),
        shards=2,
    )
    part_task_pairs = re.findall(
        r"part=(\d+)/part-(\d+)", " ".join(sharded.read().inputFiles())
    )
    assert sorted((int(part), int(task)) for part, task in part_task_pairs) == [
        (i, i) for i in range(16)
    ]


def test_transfer_plan_respects_capacities_and_costs():
    shards = np.repeat([0, 1], 4)
    sizes = np.full(8, 10)
    assert (
        plan_transfers(shards, sizes, np.array([50, 50, 50])).tolist()
        == shards.tolist()
    )
    transfer_costs = np.array([[0, 1, 9], [1, 0, 1]])
    assert plan_transfers(
        shards, sizes, np.array([30, 40, 10]), transfer_costs
    ).tolist() == [0, 0, 0, 1, 1, 1, 1, 2]
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers(shards, sizes, np.array([30, 30]))


@given(
    arrays(np.int64, 3, elements=st.integers(0, 2)),
    arrays(np.int64, 3, elements=st.integers(2, 3)),
    arrays(np.int64, (3, 3), elements=st.integers(0, 9), fill=st.nothing()),
)
def test_min_cost_flow_matches_brute_force(supplies, capacities, costs):
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    unit_sources = np.repeat(np.arange(3), supplies)
    feasible_assignments = (
        list(sinks)
        for sinks in product(range(3), repeat=len(unit_sources))
        if all(
            sinks.count(sink) <= capacity for sink, capacity in enumerate(capacities)
        )
    )
    assert (flow * costs).sum() == min(
        costs[unit_sources, sinks].sum() for sinks in feasible_assignments
    )


def test_slots_are_independent_of_random_directory_names(spark, tmp_path, monkeypatch):
    docs = create_docs_df(spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)])

    def compute_slot_assignments(uuid_digits: str) -> list:
        monkeypatch.setattr(
            "tokentide.llm.sharding.uuid4",
            (UUID(digit * 32) for digit in uuid_digits).__next__,
        )
        sharded = write_shards(docs, str(tmp_path / uuid_digits), 3)
        return sorted(
            sharded.reshard(sharded.equal_capacities(4))
            .read()
            .select("doc_id", "shard", "slot")
            .collect()
        )

    assert compute_slot_assignments("1234") == compute_slot_assignments("4321")
