"""CLI tests that chain each command's output into the next. All texts and pages are synthetic."""

from collections.abc import Callable
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import apply_random_edits, generate_toxic_text, generate_text
from tokentide.llm.cli import main


@pytest.fixture
def new_path(tmp_path) -> Callable[[], str]:
    counter = count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def given(new_path) -> Callable[..., str]:
    """Provide a helper that writes columns to a Parquet file and returns its path."""

    def write_table(**columns) -> str:
        pq.write_table(
            pa.table({name: list(values) for name, values in columns.items()}),
            path := new_path(),
        )
        return path

    return write_table


@pytest.fixture
def run(spark, new_path) -> Callable[..., str]:
    """Provide a helper that runs a CLI command and returns its output path."""

    def run_command(command: str, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *flags, "--output", output_path := new_path()], spark)
        return output_path

    return run_command


def read_sorted_column(path: str, column: str) -> list:
    return sorted(pq.read_table(path)[column].to_pylist())


def test_toxicity_model_filters_unseen_corpus(given, run):
    rng = Random(0)
    texts = [
        generate_text(rng, 80) if doc_id % 5 else generate_toxic_text(rng, 80)
        for doc_id in range(300)
    ]
    train_path = given(doc_id=range(300), text=texts)
    confirmed_path = given(doc_id=range(0, 300, 10))
    model_path = run(
        "train_toxicity", docs=train_path, confirmed=confirmed_path, prior=0.2
    )
    holdout_path = given(
        doc_id=[1, 2], text=[generate_text(rng, 80), generate_toxic_text(rng, 80)]
    )
    assert read_sorted_column(
        run("drop_toxic", docs=holdout_path, model=model_path), "doc_id"
    ) == [1]
    assert read_sorted_column(
        run("drop_toxic", docs=holdout_path, model=model_path, threshold=1.1), "doc_id"
    ) == [1, 2]


def test_deduplicated_documents_are_packed(given, run, byte_library):
    rng = Random(1)
    text = generate_text(rng, 200)
    docs_path = given(
        doc_id=[1, 2, 3], text=[text, text, apply_random_edits(rng, text, 1)]
    )
    for command in ("drop_exact_duplicates", "drop_near_duplicates", "drop_repeats"):
        docs_path = run(command, docs=docs_path)
    assert read_sorted_column(docs_path, "doc_id") == [2]

    ids = byte_library.encode(text, add_special_tokens=False).ids
    assert read_sorted_column(run("count_tokens", docs=docs_path), "n_tokens") == [
        len(ids)
    ]
    sequences_path = run("pack", docs=docs_path, capacity=64, end_id=7)
    assert sorted(
        np.frombuffer(b"".join(read_sorted_column(sequences_path, "ids")), "<u4")
    ) == sorted([*ids, 7])
    assert max(read_sorted_column(sequences_path, "n_tokens")) == 64


def test_encode_decode_round_trip(given, run):
    encoded_path = run(
        "encode_pieces", docs=given(doc_id=[1, 2], text=["one two", "três"])
    )
    assert read_sorted_column(run("decode_pieces", rows=encoded_path), "decoded") == [
        "one two",
        "três",
    ]


def test_shard_then_reshard_corpus(given, run, new_path):
    root = new_path()
    docs_path = given(doc_id=range(200), text=map(str, range(200)))
    assert read_sorted_column(
        run("shard", docs=docs_path, root=root, shards=2), "shard"
    ) == [0, 1]
    sizes_path = run("reshard", root=root, shards=3)
    assert (
        read_sorted_column(sizes_path, "shard") == [0, 1, 2]
        and sum(read_sorted_column(sizes_path, "rows")) == 200
    )


def test_lookup_resolves_payload_of_archived_revisit(given, run, new_path):
    root = new_path()
    urls = ["http://a.example/", "http://b.example/"]
    html = "<p>same</p>" * 100
    counts_path = run(
        "archive", pages=given(page_id=[1, 2], url=urls, html=[html, html]), root=root
    )
    assert read_sorted_column(counts_path, "record_type") == ["response", "revisit"]
    assert read_sorted_column(
        run("look_up", root=root, urls=given(url=urls[:1])), "payload"
    ) == [html.encode()]


def test_missing_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["reshard", "--root", "corpus"])
    assert "required: --shards" in capsys.readouterr().err
