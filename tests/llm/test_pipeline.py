"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_toxic_text,
    generate_text,
    create_docs_df,
    with_conflicting_columns,
)

RNG = Random(4)
CLEAN_DOCS = {doc_id: generate_text(RNG, 200) for doc_id in range(200)}
TOXIC_DOCS = {doc_id: generate_toxic_text(RNG, 100) for doc_id in range(200, 260)}
REPEATED_PASSAGE = generate_text(RNG, 60)
INJECTED_DOCS = {
    300: CLEAN_DOCS[0].encode().upper().decode(),
    301: apply_random_edits(RNG, CLEAN_DOCS[1], 2),
    302: f"{REPEATED_PASSAGE}: {generate_text(RNG, 100)}",
    303: f"Quoted<{REPEATED_PASSAGE}>in full.",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    documents = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "n_chars": list(map(len, texts.values())),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    labelled_ids = list(texts)[::2]
    labels = {
        "doc_id": labelled_ids,
        "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_packs_only_non_toxic_deduplicated_text(spark, folder, byte_library):
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = CLEAN_DOCS | {
        300: INJECTED_DOCS[300],
        302: INJECTED_DOCS[302],
        303: "Quoted<>in full.",
    }
    del expected[0]
    assert {
        doc_id: byte_library.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def run_filter_stages(**conditions: str) -> list[int]:
        stages = [
            (name, lambda _, docs, __, condition=condition: docs.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
        )

    error_condition = "raise_error('stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_filter_stages(early="doc_id < 5", late=error_condition)
    assert [path.name for path in tmp_path.iterdir()] == ["early"]
    assert run_filter_stages(early=error_condition, late="doc_id > 2") == [3, 4]
    assert run_filter_stages(early=error_condition, late=error_condition) == [3, 4]


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}").slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "corpus",
    [[], [(doc_id, text) for doc_id in (1, 1, None) for text in EDGE_CASE_TEXTS]],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, folder, corpus):
    docs = with_conflicting_columns(create_docs_df(spark, corpus))
    docs = docs.selectExpr("*", "bigint(NULL) AS n_chars", "string(NULL) AS lang")
    *filtered_dfs, packed_df = (
        stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES
    )
    for filtered_df in filtered_dfs:
        assert filtered_df.dtypes == docs.dtypes and bool(
            filtered_df.collect()
        ) == bool(corpus)
    assert packed_df.filter("piece = 0").count() == len(corpus)
