"""Test chunking against the reference tokenizer and sequence packing against best-fit decreasing."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import best_fit_bin_loads
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    load_sample_corpus,
    create_docs_df,
    with_conflicting_columns,
)
from tokentide.llm import queries
from tokentide.llm.best_fit import plan_best_fit
from tokentide.llm.packing import assemble_sequences, chunk_documents, pack_pieces


def expected_pieces(tokenizer, corpus, capacity):
    for doc_id, text in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def assert_best_fit(placements, capacity):
    """Assert that ``(bin, offset, length)`` placements are contiguous and match best-fit decreasing bin loads."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert list(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == best_fit_bin_loads(
        [length for _, _, length in placements], capacity
    )


def test_sample_packing_matches_sequential_reference(spark, samples, byte_library):
    packed_rows = queries.best_fit_packing(spark, str(samples / "sf0.01")).collect()
    pieces = expected_pieces(byte_library, load_sample_corpus(samples / "sf0.01"), 1024)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece, crc32(ids)) for *piece, ids in pieces
    )
    assert_best_fit(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 1024
    )


def test_packs_edge_cases_and_skewed_lengths_across_partitions(
    spark, crowded, byte_library
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *["same length"] * 200,
    ]
    corpus = [(doc_id, text) for doc_id in (1, 1, None) for text in texts]
    pieces_df = chunk_documents(
        with_conflicting_columns(create_docs_df(spark, corpus)), capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS rank", "'old' AS offset"), capacity=64
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(byte_library, corpus, 64)
    )
    assert {row.rank for row in rows} == {"extra"}
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in rows], 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in sequences.values())


def test_long_text_is_chunked_into_full_pieces(spark, byte_library):
    corpus = [(1, EDGE_CASE_TEXTS[-1])]
    assert sorted(chunk_documents(create_docs_df(spark, corpus)).collect()) == list(
        expected_pieces(byte_library, corpus, 1024)
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(chunk_documents(create_docs_df(spark, []))).collect() == []


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)), st.integers(24, 33))
def test_plan_matches_sequential_packing(length_counts, capacity):
    placements = [
        (
            run.first_bin + item // run.per_bin,
            run.first_offset + item % run.per_bin * run.length,
            run.length,
        )
        for run in plan_best_fit(length_counts, capacity)
        for item in range(run.items)
    ]
    assert Counter(length for _, _, length in placements) == length_counts
    assert_best_fit(placements, capacity)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    length_counts = {length: 10**12 // (length + 7) for length in range(1, 1025)}
    assert len(list(plan_best_fit(length_counts, 1024))) < 10 * 1024


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(plan_best_fit({9: 1}, 8))
