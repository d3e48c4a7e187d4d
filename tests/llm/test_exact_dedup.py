"""Test that exact deduplication groups matching texts and keeps one row per group."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tests.support.compare import assert_same_rows, run_sql
from tokentide.definitions import load_sql
from tokentide.llm import queries
from tokentide.llm.dedup.exact import drop_exact_duplicates, exact_duplicates


def test_sample_matches_reference_sql_without_python_udfs(spark, samples, capsys):
    sf_dir = str(samples / "sf0.01")
    result_df = queries.exact_dedup(spark, sf_dir)
    assert_same_rows(result_df.toArrow(), run_sql(load_sql("exact_duplicates"), sf_dir))
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize(("salts", "digest_digits"), [(64, 64), (2, 1), (1, 0)])
def test_groups_by_full_content_despite_hash_collisions(spark, salts, digest_digits):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÀB",
        "Àb",
        "àb",
        "İ",
        "i",
        "K",
        "K",
        "a b",
        "a  b",
        *["hot", "HOT"] * 300,
    ]
    contents = [(text or "").encode().lower() for text in texts]
    max_ids = {content: doc_id for doc_id, content in enumerate(contents)}
    group_sizes = Counter(contents)
    expected = [
        (
            doc_id,
            max_ids[content],
            group_sizes[content],
            doc_id == max_ids[content],
            sha256(content).hexdigest(),
        )
        for doc_id, content in enumerate(contents)
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, list(enumerate(texts)), partitions=7)
    )
    assert sorted(exact_duplicates(docs, salts, digest_digits).collect()) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    corpus = [
        (2, "a"),
        (2, "a"),
        (None, "A"),
        (1, "a"),
        (None, "b"),
        (None, "b"),
        (2, "c"),
        (3, "C"),
        (7, None),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, corpus))
    labelled_rows = exact_duplicates(docs).collect()
    expected_retained = [(2, 2, 4), (None, None, 2), (3, 3, 2), (7, 7, 1)]
    assert len(labelled_rows) == len(corpus)
    assert Counter(row[:3] for row in labelled_rows if row.kept) == Counter(
        expected_retained
    )

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        [(2, "a"), (None, "b"), (3, "C"), (7, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_duplicates(create_docs_df(spark, [])).collect()
        == drop_exact_duplicates(create_docs_df(spark, [])).collect()
        == []
    )
