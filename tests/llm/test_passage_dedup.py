"""Test passage deduplication against a brute-force sliding-window reference."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    load_sample_corpus,
    create_docs_df,
    with_conflicting_columns,
)
from tokentide.llm import queries
from tokentide.llm.arrays.ragged import Ragged, concat_ranges
from tokentide.llm.dedup.passages import drop_repeats, remove_repeats
from tokentide.llm.dedup.prefix_free import PrefixFreeParser, rank_byte_slices


def test_sample_matches_brute_force(spark, samples):
    corpus = load_sample_corpus(samples / "sf0.01")
    sizes = {doc_id: len(text.encode()) for doc_id, text in corpus}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force.find_repeated_spans(
            corpus
        ).items()
    ]
    assert (
        sorted(queries.passage_dedup(spark, str(samples / "sf0.01")).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("match_bytes", "crowded"), [(100, 10_000), (100, 3), (13, 10_000)]
)
def test_overlapping_repeats_match_brute_force(spark, configure, match_bytes, crowded):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = Random(match_bytes + crowded)
    passage = generate_text(rng, 90)
    boundary_text = "".join(rng.choices("klmnopq", k=100))
    texts = [
        *(
            generate_text(rng, 30)
            + passage[rng.randint(0, 99) :]
            + generate_text(rng, 9)
            for _ in range(40)
        ),
        *(apply_random_edits(rng, passage, 2) for _ in range(20)),
        *("".join(rng.choices("ab\x00", [30, 1, 1], k=600)) for _ in range(10)),
        *(
            boundary_text,
            f"<{boundary_text}>",
            f"[{boundary_text[:99]}]",
            boundary_text[:50],
            boundary_text[50:],
            boundary_text + boundary_text,
            f"{boundary_text}-{boundary_text}",
        ),
        *EDGE_CASE_TEXTS,
    ]
    corpus = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    rows = remove_repeats(create_docs_df(spark, corpus), match_bytes, crowded).collect()
    assert {
        row.doc_id: (row.spans, row.kept) for row in rows
    } == brute_force.find_repeated_spans(corpus, match_bytes)
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)


def test_handles_null_and_duplicate_ids(spark):
    first_text = generate_text(Random(1), 40)
    second_text = generate_text(Random(2), 40)
    corpus = [
        (None, first_text),
        (4, first_text),
        (4, first_text),
        (6, second_text + "!"),
        (6, second_text + "?"),
    ]
    remaining_lengths = Counter(
        (row.doc_id, len(row.kept))
        for row in remove_repeats(create_docs_df(spark, corpus)).collect()
    )
    assert remaining_lengths == {
        (None, 0): 1,
        (4, len(first_text.encode())): 2,
        (6, len(second_text.encode()) + 1): 1,
        (6, 1): 1,
    }


def test_drop_repeats_preserves_columns_utf8_boundaries_and_unique_texts(spark):
    passage = generate_text(Random(1), 40)
    corpus = [
        (1, f"é{passage}é"),
        (2, f"a©{passage}èb"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "short"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, corpus))
    deduped_df = drop_repeats(docs)
    assert deduped_df.columns == docs.columns
    assert {row.doc_id: (row.text, row.spans) for row in deduped_df.collect()} == {
        doc_id: ("ab" if doc_id == 2 else text, "extra")
        for doc_id, text in corpus
        if doc_id != 3
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeats(create_docs_df(spark, [])).collect()
        == drop_repeats(create_docs_df(spark, [])).collect()
        == []
    )


@given(st.lists(st.text("ab", max_size=150), max_size=4), st.integers(4, 40))
def test_each_window_belongs_to_one_phrase_and_contains_its_closing_trigger(
    texts, match_bytes
):
    content = Ragged.of_bytes(pa.array(texts, pa.string()))
    parser = PrefixFreeParser(match_bytes)
    phrases = parser.parse(content)
    window_starts = concat_ranges(
        content.starts, np.maximum(content.lengths - match_bytes + 1, 0)
    )
    assert (
        concat_ranges(phrases.starts, phrases.windows).tolist()
        == window_starts.tolist()
    )
    assert (
        phrases.closing_triggers + parser.trigger_bytes <= phrases.starts + match_bytes
    ).all()


@given(st.text("abc", max_size=80))
def test_suffix_ranks_form_inverse_suffix_array(text):
    starts = np.arange(len(text))
    ranks = rank_byte_slices(
        np.frombuffer(text.encode(), np.uint8), starts, len(text) - starts
    )
    assert np.argsort(ranks).tolist() == sorted(starts, key=lambda start: text[start:])
