"""Tests for toxicity training from confirmed positives and unlabelled data. All toxic terms are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_toxic_text,
    generate_text,
    create_docs_df,
    with_conflicting_columns,
)
from tokentide.llm import queries
from tokentide.llm.positive_unlabelled import Examples, fit, compute_risk_gradients
from tokentide.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    corpus = [
        (doc_id, generate_text(rng, 80) if doc_id % 5 else generate_toxic_text(rng, 80))
        for doc_id in range(1000)
    ]
    confirmed_df = create_docs_df(
        spark, [(doc_id, "") for doc_id in (*range(0, 1000, 15), 0, None, -1)]
    )
    docs_df = create_docs_df(spark, corpus + [(None, text) for text in EDGE_CASE_TEXTS])
    return train_toxicity(
        with_conflicting_columns(docs_df), confirmed_df, prior=0.2, most_examples=500
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, samples):
    scores = queries.toxicity_scores(spark, str(samples / "sf0.1")).toPandas()
    held_out = scores[scores.held_out].merge(
        pq.read_table(samples / "sf0.1/labels.parquet").to_pandas()
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.85 * held_out.predicted.sum()
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= THRESHOLD)).all()
    )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, samples, tmp_path
):
    labels = pq.read_table(samples / "sf0.01/labels.parquet").to_pandas()
    labels.toxic ^= np.array(
        [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id], int
    )
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(samples / "sf0.01/documents.parquet").select([0, 1]),
        tmp_path / "documents.parquet",
    )
    baseline_df, modified_df = (
        queries.toxicity_scores(spark, str(data_dir))
        for data_dir in (samples / "sf0.01", tmp_path)
    )
    assert sorted(baseline_df.collect()) == sorted(modified_df.collect())


def test_drop_toxic_keeps_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, model
):
    rng = Random(1)
    clean_rows = [
        (doc_id, text)
        for doc_id in (1, 1, None)
        for text in [*EDGE_CASE_TEXTS, generate_text(rng, 500)]
    ]
    toxic_rows = [
        (2, generate_toxic_text(rng, 30).upper()),
        (None, f"{generate_text(rng, 50_000)} {generate_toxic_text(rng, 1000)}"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, clean_rows + toxic_rows))
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.first().score == "extra"
    )
    assert sorted(
        map(tuple, filtered_df.select("doc_id", "text").collect()), key=str
    ) == sorted(clean_rows, key=str)


def test_learns_from_term_frequency_when_term_also_appears_in_clean_text(spark):
    rng = Random(3)
    texts = [
        apply_random_edits(
            rng, generate_text(rng, 150), 1 if doc_id % 10 else 8, ["zwick"]
        )
        for doc_id in range(600)
    ]
    docs_df = create_docs_df(spark, list(enumerate(texts)))
    model = train_toxicity(docs_df, docs_df.where("doc_id % 20 = 0"), prior=0.1)
    assert {row.doc_id for row in drop_toxic(docs_df, model).collect()} == {
        doc_id for doc_id in range(600) if doc_id % 10
    }


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    empty_df = create_docs_df(spark, [])
    docs_df = create_docs_df(
        spark, [(1, generate_toxic_text(Random(2), 50)), (2, None)]
    )
    for name, original in {
        "trained": model,
        "blank": train_toxicity(empty_df, empty_df, prior=0.1),
    }.items():
        original.to_table(spark).write.parquet(str(tmp_path / name))
        reloaded = ToxicityModel.from_table(spark.read.parquet(str(tmp_path / name)))
        assert set(score_toxicity(docs_df, reloaded).collect()) == set(
            score_toxicity(docs_df, original).collect()
        )


def test_training_and_scoring_handle_empty_input(spark, model):
    empty_df = create_docs_df(spark, [])
    docs_df = create_docs_df(spark, [(1, generate_toxic_text(Random(2), 50))])
    assert (
        score_toxicity(docs_df, train_toxicity(empty_df, empty_df, prior=0.1))
        .first()
        .score
        == 0
    )
    assert drop_toxic(empty_df, model).collect() == []


def test_class_prior_calibrates_probabilities_from_few_labelled_positives():
    """Two fifths of the unlabelled examples have the only feature. Half of those are positive; all others are negative."""
    has_feature = np.repeat([True, True, False], [50, 400, 600])
    row_indices = np.flatnonzero(has_feature)
    examples = Examples(
        np.arange(len(has_feature) + 1),
        row_indices,
        np.zeros_like(row_indices),
        np.ones(len(row_indices)),
    )
    probabilities = fit(
        examples, np.arange(len(has_feature)) < 50, 1, prior=0.2, penalty=0
    ).probabilities(examples)
    assert (probabilities[0], probabilities[-1]) == pytest.approx((0.5, 0), abs=0.02)


def test_negative_risk_switches_to_gradient_ascent():
    is_positive = np.array([True, False])
    assert np.sign(
        compute_risk_gradients(np.array([0.0, 0.0]), is_positive, prior=0.5)
    ).tolist() == [-1, 1]
    assert np.sign(
        compute_risk_gradients(np.array([9.0, -9.0]), is_positive, prior=0.5)
    ).tolist() == [1, -1]
