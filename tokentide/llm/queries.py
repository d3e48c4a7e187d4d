"""End-to-end queries that run each corpus operator on a data directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession

from tokentide.functions.sql import named_columns
from tokentide.llm.archive.warc import write_archive
from tokentide.llm.dedup.exact import exact_duplicates
from tokentide.llm.dedup.near import near_duplicates
from tokentide.llm.dedup.passages import remove_repeats
from tokentide.llm.fingerprints import match_fingerprints
from tokentide.llm.packing import chunk_documents, pack_pieces
from tokentide.llm.tokenizers.sentence_pieces import round_trip
from tokentide.llm.tokenizers.token_counts import count_tokens
from tokentide.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    estimate_prior,
    score_toxicity,
    train_toxicity,
)
from tokentide.runtime import create_scratch_dir

_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates."""
    return exact_duplicates(read_table(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate component, using five-word shingles and 75% similarity."""
    return near_duplicates(read_table(spark, data_dir))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occur earlier in the corpus."""
    digests = named_columns(
        n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)"
    )
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", *digests
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its cluster, linking documents that share a fingerprint band and pass a similarity check."""
    return match_fingerprints(read_table(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 1,024 tokens."""
    chunks = chunk_documents(read_table(spark, data_dir))
    return pack_pieces(
        chunks.select(
            "doc_id", "piece", "start", "length", *named_columns(ids_crc32="crc32(ids)")
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1,024 tokens."""
    return count_tokens(read_table(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    digests = named_columns(
        ids_sha256="sha2(ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return round_trip(read_table(spark, data_dir)).select(
        "doc_id", "n_tokens", *digests
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on all documents and 75% of the labels. Non-toxic labels are used only to estimate the prior."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {_HELD_OUT}")
    return train_toxicity(
        read_table(spark, data_dir),
        train_labels.filter("toxic = 1"),
        estimate_prior(train_labels),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        *named_columns(held_out=_HELD_OUT),
        "score",
        *named_columns(predicted=f"int(score >= {THRESHOLD}D)"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page to a WARC archive and read it back by URL."""
    pages = read_table(spark, data_dir, "pages")
    records = write_archive(pages, f"{create_scratch_dir(spark)}/archive").look_up(
        pages
    )
    payload_cols = named_columns(
        payload_bytes="coalesce(length(payload), payload_bytes)",
        payload_digest="coalesce(sha1(payload), payload_digest)",
    )
    return records.select("page_id", *payload_cols, "record_type", "refers_to")
