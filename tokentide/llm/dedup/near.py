"""Near-duplicate removal using MinHash LSH with tensored banding.

Standard banding needs separate MinHash values for each hash table. Tensoring computes two small sets of
half keys and uses each left-right pair as a table key (Christiani, "Fast Locality-Sensitive Hashing
Frameworks", 2019). With the defaults, 256 tables need 64 MinHash values instead of 1,024.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.llm.arrays.hashing import hash_rows
from tokentide.llm.arrays.ragged import Ragged
from tokentide.llm.arrays.shingles import compute_minhashes
from tokentide.llm.dedup.linking import compute_similarity_clusters
from tokentide.llm.documents import DOC_KEY_COLUMNS, filter_documents_by_keys
from tokentide.operators.dedup import first_per_key
from tokentide.runtime import stored


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with ``halves`` half keys per side, each built from ``hashes_per_half`` MinHash values."""

    halves: int
    hashes_per_half: int = 2

    @classmethod
    def for_similarity(
        cls, percent: int, miss_rate: float, hashes_per_half: int = 2
    ) -> "TensoredBanding":
        """Return the smallest scheme with a false negative rate of at most ``miss_rate`` at the threshold.

        A pair is missed only if all of its left half keys differ or all of its right half keys differ.
        """
        half_mismatch_prob = 1 - (percent / 100) ** hashes_per_half
        return cls(
            (
                ceil(log(miss_rate / 2, half_mismatch_prob))
                if 0 < half_mismatch_prob < 1
                else 1
            ),
            hashes_per_half,
        )

    def keys(self, sets: Ragged) -> np.ndarray:
        """Compute each set's half keys. The least significant bit is 0 for left and 1 for right."""
        signatures = compute_minhashes(sets, 2 * self.halves * self.hashes_per_half)
        half_keys = hash_rows(
            signatures.reshape(len(sets), 2 * self.halves, self.hashes_per_half)
        )
        return half_keys << 1 | np.arange(2 * self.halves, dtype=np.uint64) % 2

    def buckets(self, keys: DataFrame) -> DataFrame:
        """Combine each node's left and right half keys into bucket keys.

        Half keys unique to one node have already been filtered out, which eliminates most nodes.
        """
        side_filters = {"lefts": "key % 2 = 0", "rights": "key % 2 != 0"}
        return (
            keys.groupBy("node", "n_shingles")
            .agg(
                *named_columns(
                    **{
                        name: f"collect_list(key) FILTER (WHERE {predicate})"
                        for name, predicate in side_filters.items()
                    }
                )
            )
            .selectExpr("node", "n_shingles", "rights", "explode(lefts) AS left_half")
            .selectExpr(
                "node", "n_shingles", "left_half", "explode(rights) AS right_half"
            )
            .selectExpr(
                "node", "n_shingles", "xxhash64(left_half, right_half) AS bucket"
            )
        )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, miss_rate: float = 5e-6
) -> DataFrame:
    """Cluster near-duplicate documents and flag the rows to keep.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` for each input row. Other columns are ignored, and empty input produces empty output.

    Texts are ASCII-lowercased and split on ASCII whitespace. Documents are linked if the Jaccard
    similarity of their full shingle sets is at least ``percent``. ``miss_rate`` is the false negative
    rate for pairs exactly at the threshold; more similar pairs are missed far less often.

    A text shorter than ``shingle_words`` words forms a single shingle. A null text or one with no
    words has no shingles and is never linked. Ids are only labels: rows that share an id are compared
    by text like any others, and ``component_id`` is null only if every id in the component is.
    """
    clusters = compute_similarity_clusters(
        docs, TensoredBanding.for_similarity(percent, miss_rate), shingle_words, percent
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        *named_columns(kept="doc_id <=> component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, miss_rate: float = 5e-6
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, choosing the smallest id and preserving all columns."""
    clusters = compute_similarity_clusters(
        docs, TensoredBanding.for_similarity(percent, miss_rate), shingle_words, percent
    )
    singleton_keys = [
        f"IF(component IS NULL, {column}, 0)" for column in DOC_KEY_COLUMNS
    ]
    return filter_documents_by_keys(
        docs,
        stored(
            first_per_key(
                clusters, ["component", *singleton_keys], DOC_KEY_COLUMNS
            ).select(*DOC_KEY_COLUMNS)
        ),
    )
