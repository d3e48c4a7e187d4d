"""Test Jaccard similarity estimates and LSH band matching on text fingerprints."""

from random import Random

import pytest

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
from tokentide.llm.fingerprints import (
    fingerprint,
    estimate_jaccard_similarity,
    match_fingerprints,
)


def compute_similarities(spark, pairs):
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {name: fingerprint(name) for name in "ab"}
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            estimate_jaccard_similarity("a", "b")
        ).collect()
    ]


def test_jaccard_similarity_estimate_is_unbiased(spark):
    rng = Random(0)
    pairs = [
        (text := generate_text(rng, 200), apply_random_edits(rng, text, num_edits))
        for num_edits in range(1, 60)
        for _ in range(5)
    ]
    shingle_set_pairs = [map(brute_force.shingles, pair) for pair in pairs]
    errors = [
        estimate - len(a & b) / len(a | b)
        for estimate, (a, b) in zip(
            compute_similarities(spark, pairs), shingle_set_pairs
        )
    ]
    assert sum(errors) / len(errors) == pytest.approx(0, abs=0.01)
    assert max(map(abs, errors)) < 0.17


def test_similarity_depends_only_on_normalized_word_sequence(spark):
    long_text = generate_text(Random(1), 20_000)
    equivalent_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " \n"),
        ("One  Two\tthree", "one two THREE "),
    ]
    different_pairs = [("", "word"), ("É", "é"), ("a b", "b a")]
    assert compute_similarities(spark, equivalent_pairs + different_pairs) == [1] * len(
        equivalent_pairs
    ) + [0] * len(different_pairs)
    assert compute_similarities(spark, [(long_text, long_text[: len(long_text) // 2])])[
        0
    ] == pytest.approx(0.5, abs=0.15)


def test_sample_matches_brute_force(spark, samples):
    matches = queries.fingerprint_matches(spark, str(samples / "sf0.01")).collect()
    assert dict(matches) == brute_force.compute_similarity_clusters(
        load_sample_corpus(samples / "sf0.01")
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    corpus = [(3, "a b"), (3, "a b"), (None, "A B"), (1, None), (2, None)]
    matches = match_fingerprints(
        with_conflicting_columns(create_docs_df(spark, corpus))
    ).collect()
    assert sorted(matches, key=str) == [(1, 1), (2, 2), (3, 3), (3, 3), (None, 3)]
    assert create_docs_df(spark, []).select(fingerprint()).collect() == []
