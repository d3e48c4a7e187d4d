"""MinHash fingerprints: compact strings for estimating document similarity.

A fingerprint hex-encodes 16 bits of the minimum hash under each of 128 permutations of a text's
five-word shingles. It depends only on the text, so it can be stored and compared across corpora.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokentide.llm.arrays.batches import compute_struct_column
from tokentide.llm.arrays.hashing import hash_rows, mix64
from tokentide.llm.arrays.ragged import Ragged
from tokentide.llm.arrays.shingles import compute_minhashes, shingle_sets
from tokentide.llm.dedup.linking import compute_similarity_clusters

NUM_PERMUTATIONS = 128
SHINGLE_WORDS = 5


def fingerprint(text_col: str = "text") -> Column:
    """Compute the MinHash fingerprint of a text column, using the full text.

    ASCII case and the type and amount of whitespace are ignored. All texts without words,
    including null, share one fingerprint, which matches no other.
    """

    def compute_hex_signatures(column: pa.Array) -> tuple[list[str]]:
        signatures = _compute_signatures(
            shingle_sets(Ragged.of_bytes(column), SHINGLE_WORDS)
        )
        return ([signature.tobytes().hex() for signature in signatures],)

    return compute_struct_column(
        f"CAST({text_col} AS STRING)", compute_hex_signatures, "digits STRING"
    )["digits"]


def estimate_jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of MinHash values that match in two fingerprint columns, or null if either is null.

    This estimates the Jaccard similarity of the texts' shingles with a standard error of at most 0.045.
    """
    positions = f"sequence(1, {4 * NUM_PERMUTATIONS}, 4)"
    match_expr = (
        f"substring(binary({left_col}), at, 4) = substring(binary({right_col}), at, 4)"
    )
    return F.expr(
        f"aggregate({positions}, 0, (total, at) -> total + int({match_expr})) / {NUM_PERMUTATIONS}"
    )


@dataclass(frozen=True)
class SignatureBands:
    """LSH banding: each band of ``width`` consecutive signature values is the key for one hash table."""

    width: int

    def keys(self, shingles: Ragged) -> np.ndarray:
        return hash_rows(
            _compute_signatures(shingles).reshape(
                len(shingles), NUM_PERMUTATIONS // self.width, self.width
            )
        )

    def buckets(self, keys: DataFrame) -> DataFrame:
        return keys.withColumnRenamed("key", "bucket")


def match_fingerprints(
    docs: DataFrame, percent: int = 75, band_width: int = 4
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of matches.

    Documents match if their fingerprints share a band and the Jaccard similarity of their full
    shingle sets is at least ``percent``. With the defaults, the false negative rate at the threshold
    is five per million pairs; lower thresholds need narrower bands. A text without words matches
    nothing. Ids are only row labels, and ``class_id`` is null only if all ids in the component are
    null. Other columns are ignored, and empty input produces empty output.
    """
    if NUM_PERMUTATIONS % band_width:
        raise ValueError(f"The width of a band must divide {NUM_PERMUTATIONS}.")
    clusters = compute_similarity_clusters(
        docs, SignatureBands(band_width), SHINGLE_WORDS, percent
    )
    return clusters.selectExpr("doc_id", "component_id AS class_id")


def _compute_signatures(shingles: Ragged) -> np.ndarray:
    return mix64(compute_minhashes(shingles, NUM_PERMUTATIONS)).astype(">u2", order="C")
