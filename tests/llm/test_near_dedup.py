"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import Counter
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
from tokentide.llm.arrays.ragged import Ragged
from tokentide.llm.arrays.shingles import shingle_sets
from tokentide.llm.dedup.near import (
    TensoredBanding,
    drop_near_duplicates,
    near_duplicates,
)
from tokentide.llm.dedup.prefix_filter import (
    generate_centre_candidates,
    build_prefix_index,
)


def build_shingle_sets(texts):
    return shingle_sets(Ragged.of_bytes(pa.array(texts, pa.string())), 5)


def assert_matches_brute_force(result_df, corpus, percent=75):
    clusters = brute_force.compute_similarity_clusters(corpus, percent)
    expected = [
        (
            doc_id,
            len(brute_force.shingles(text)),
            clusters[doc_id],
            doc_id == clusters[doc_id],
        )
        for doc_id, text in corpus
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_sample_matches_brute_force(spark, samples):
    sf_dir = samples / "sf0.01"
    assert_matches_brute_force(
        queries.near_dedup(spark, str(sf_dir)), load_sample_corpus(sf_dir)
    )


@pytest.mark.parametrize("percent", [75, 90])
def test_large_clusters_chains_and_shared_passages_match_brute_force(spark, percent):
    rng = Random(percent)
    base_text = generate_text(rng, 120)
    excluded_base_text = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    chain_text = generate_text(rng, 400)
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(150)),
        *(
            apply_random_edits(rng, excluded_base_text, rng.randint(2, 6), ["x", "y"])
            for _ in range(200)
        ),
        *(f"{generate_text(rng, rng.randint(0, 40))} {passage}" for _ in range(80)),
        *(
            " ".join(chain_text.split()[start : start + 100])
            for start in range(0, 300, 5 if percent == 90 else 12)
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    corpus = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    assert_matches_brute_force(
        near_duplicates(create_docs_df(spark, corpus), percent=percent), corpus, percent
    )


def test_threshold_is_inclusive_and_ids_do_not_affect_matching(spark):
    three_shingle_text, four_shingle_text, five_shingle_text = (
        "a b c d e f g h i"[: 2 * num_words] for num_words in (7, 8, 9)
    )
    unrelated_text = "p q r s t u v w"
    corpus = [
        (5, three_shingle_text),
        (7, four_shingle_text.upper()),
        (9, unrelated_text),
        (9, unrelated_text),
        (9, "É"),
        (3, "é"),
        (None, unrelated_text),
        (None, "z"),
    ]
    corpus += [
        (1, None),
        (2, ""),
        (20, five_shingle_text.replace("a", "k")),
        (21, three_shingle_text.replace("c", "k")),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, corpus))

    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in near_duplicates(docs).collect()
    )
    expected_representatives = {
        (doc_id, doc_id, True): 1 for doc_id in (5, 3, 1, 2, 20, 21, None)
    }
    assert actual == expected_representatives | {
        (7, 5, False): 1,
        (9, 9, True): 3,
        (None, 9, False): 1,
    }

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        set(corpus) - {(7, four_shingle_text.upper()), (None, unrelated_text)}
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_docs_df(spark, [])).count() == 0
    assert drop_near_duplicates(create_docs_df(spark, [])).count() == 0


def test_large_cluster_yields_about_one_candidate_pair_per_document(spark):
    rng = Random(3)
    base_text = generate_text(rng, 200)
    shingles = build_shingle_sets(
        [
            base_text,
            *(
                apply_random_edits(rng, base_text, rng.randint(1, 12))
                for _ in range(999)
            ),
        ]
    )
    table = pa.table(
        {
            "node": range(1000),
            "shingles": Ragged(
                shingles.values.view(np.int64), shingles.offsets
            ).to_lists(),
        }
    )
    assert (
        300
        < generate_centre_candidates(
            build_prefix_index(spark.createDataFrame(table), 75)
        )
        .distinct()
        .count()
        < 2000
    )


def test_tensored_banding_finds_pairs_at_threshold_with_few_hashes():
    banding = TensoredBanding.for_similarity(75, 5e-6)
    assert (banding.halves**2, 2 * banding.halves * banding.hashes_per_half) == (
        256,
        64,
    )
    rng = Random(0)
    texts = [generate_text(rng, 44).split() for _ in range(3000)]
    full_text_keys, prefix_keys = (
        banding.keys(build_shingle_sets([" ".join(words[:stop]) for words in texts]))
        for stop in (44, 34)
    )
    key_matches = full_text_keys == prefix_keys
    assert key_matches.mean() == pytest.approx(0.75**2, abs=0.01)
    assert (key_matches[:, ::2].any(axis=1) & key_matches[:, 1::2].any(axis=1)).all()


@given(st.lists(st.none() | st.text("aAbÉé \t\n\x00 ", max_size=60), max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [set(row.tolist()) for row in build_shingle_sets(texts)]
    reference_sets = list(map(brute_force.shingles, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]
