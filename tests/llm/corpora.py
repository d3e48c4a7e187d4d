"""Small synthetic corpora for the tests."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Corpus

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "It's what they'll say:  'sure', we've 12345 of ٣\n\n\tthem !",
    "Ünïcode 日本語　  😀 \x00 \u0085 ▁marked ÀÉ",
    "before<|endoftext|> after <s></s><unk> <|endoftext|",
    "a" * 5000,
    " " * 3000 + "x",
    "-" * 2000,
    "long text " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row doc_no text_key content digest salt keep_id kept node component keys spans lone start stop ids
    length rank piece_no block part position size count key copy_no shard slot score n_tokens is_toxic a.b""".split()


def create_docs_df(
    spark: SparkSession, corpus: Corpus, partitions: int = 3
) -> DataFrame:
    ids, texts = zip(*corpus) if corpus else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def load_sample_corpus(sf_dir: Path) -> Corpus:
    table = pq.read_table(sf_dir / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def apply_random_edits(
    rng: Random, text: str, num_edits: int, replacements: list[str] | None = None
) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = (
            rng.choice(replacements) if replacements else generate_text(rng, 1)
        )
    return " ".join(words)


def generate_toxic_text(rng: Random, num_words: int) -> str:
    """Generate random text with 10% of its words replaced by synthetic toxic terms."""
    return apply_random_edits(
        rng,
        generate_text(rng, num_words),
        num_words // 10,
        ["zwick", "Zwicker!", "vyxkopf,", "quzzwit"],
    )
