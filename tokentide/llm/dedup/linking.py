"""Cluster similar documents using MinHash LSH with exact verification.

1. Collapse documents with identical shingle sets into a single node.
2. Assign nodes to LSH buckets and pair each node with the smallest set in its bucket.
3. This fully covers two-node buckets. For larger ones, a prefix filter adds the most likely candidates.
4. Verify candidate pairs on their full sets and compute connected components from the resulting edges.
5. Use the prefix filter to find every pair that could still merge two components, and verify those too.

Every similar pair that shares a bucket ends up in one component, without enumerating all pairs in a bucket.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.llm.arrays.batches import map_batches
from tokentide.llm.arrays.ragged import Ragged
from tokentide.llm.arrays.shingles import shingle_sets
from tokentide.llm.dedup.prefix_filter import (
    generate_cross_component_candidates,
    generate_centre_candidates,
    build_prefix_index,
)
from tokentide.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts
from tokentide.operators.components import connected_components
from tokentide.operators.dedup import first_per_key
from tokentide.runtime import stored, workspace


class LshBanding(Protocol):
    """An LSH scheme in which similar sets collide in at least one hash table with high probability."""

    def keys(self, sets: Ragged) -> np.ndarray:
        """Return one row of 64-bit LSH keys per set."""

    def buckets(self, keys: DataFrame) -> DataFrame:
        """Map rows whose ``key`` is shared with another node to ``node``, ``n_shingles`` and ``bucket``."""


def compute_similarity_clusters(
    docs: DataFrame, banding: LshBanding, shingle_words: int, percent: int
) -> DataFrame:
    """Assign each document to a connected component of similar documents.

    Returns ``doc_id``, ``DOC_KEY_COLUMNS``, ``n_shingles``, a ``component`` number and ``component_id``
    (the component's smallest document id) for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``.
    A document with no words is never linked and has a null ``component``.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "The similarity must be from 1 to 100 percent, and a shingle at least one word."
        )
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as retain:
        doc_digests, nodes, star_edges = _assign_lsh_buckets(
            texts, banding, shingle_words
        )
        roots = _find_components(
            _get_candidate_texts(texts, nodes, star_edges),
            star_edges,
            shingle_words,
            percent,
        )
        members = stored(
            _with_component(nodes.select("node", "doc_id", "set_digest"), roots)
        )
        component_ids = stored(
            members.groupBy("component").agg(*named_columns(smallest_id="min(doc_id)"))
        )
        clusters = members.join(component_ids, "component").select(
            "set_digest", "component", "smallest_id"
        )
        output_columns = [
            "doc_id",
            *DOC_KEY_COLUMNS,
            "n_shingles",
            "component",
            *named_columns(component_id="coalesce(smallest_id, doc_id)"),
        ]
        return retain(
            doc_digests.join(clusters, "set_digest", "left").select(*output_columns)
        )


def _assign_lsh_buckets(
    texts: DataFrame, banding: LshBanding, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document set digests, one node per distinct set, and star edges. The LSH keys are discarded."""
    with workspace(texts.sparkSession) as retain:
        sketches = stored(_compute_sketches(texts, banding, shingle_words))
        distinct_sets = first_per_key(
            sketches.filter("n_shingles > 0"), ["set_digest"], DOC_KEY_COLUMNS
        )
        nodes = stored(
            distinct_sets.select(
                "*", *named_columns(node="monotonically_increasing_id()")
            )
        )
        return (
            retain(sketches.drop("keys")),
            retain(nodes.drop("keys")),
            retain(_build_star_edges(nodes, banding)),
        )


def _find_components(
    candidate_texts: DataFrame, star_edges: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    verify_pairs = partial(
        _verify_candidate_pairs,
        texts=candidate_texts,
        shingle_words=shingle_words,
        percent=percent,
    )
    prefix_index = build_prefix_index(
        _compute_shingle_sets(candidate_texts.filter("in_crowd"), shingle_words),
        percent,
    )
    star_candidates = star_edges.filter(
        f"node != other AND 100 * other_shingles >= {percent} * n_shingles"
    ).select("node", "other")
    roots = connected_components(
        verify_pairs(star_candidates.union(generate_centre_candidates(prefix_index)))
    )
    cross_component_edges = verify_pairs(
        generate_cross_component_candidates(
            stored(_with_component(prefix_index, roots))
        )
    )
    return (
        roots
        if cross_component_edges.isEmpty()
        else connected_components(cross_component_edges.union(roots))
    )


def _compute_sketches(
    texts: DataFrame, banding: LshBanding, shingle_words: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = shingle_sets(Ragged.of_bytes(batch["text"]), shingle_words)
            keys = banding.keys(sets)
            key_lists = Ragged(
                keys.ravel().view(np.int64), keys.shape[1] * np.arange(len(keys) + 1)
            ).to_lists()
            digests = [sha256(shingles).digest()[:16] for shingles in sets]
            yield *batch.select(
                ["doc_id", *DOC_KEY_COLUMNS]
            ).columns, sets.lengths, digests, key_lists

    schema = "doc_id BIGINT, doc_no BIGINT, text_key BIGINT, n_shingles BIGINT, set_digest BINARY, keys ARRAY<BIGINT>"
    return map_batches(texts, sketch_batches, schema)


def _build_star_edges(nodes: DataFrame, banding: LshBanding) -> DataFrame:
    """Pair each node in a shared bucket with the bucket's smallest set (``other``), including self-pairs."""
    keys = nodes.selectExpr("node", "n_shingles", "explode(keys) AS key")
    shared_keys = stored(keys.groupBy("key").count().filter("count > 1").select("key"))
    members = banding.buckets(stored(keys.join(shared_keys, "key", "left_semi")))
    bucket_centres = members.groupBy("bucket").agg(
        *named_columns(
            other="min_by(node, n_shingles)",
            other_shingles="min(n_shingles)",
            filed="count(*)",
        )
    )
    star_edges = members.join(stored(bucket_centres.filter("filed > 1")), "bucket")
    return star_edges.groupBy("node", "n_shingles", "other", "other_shingles").agg(
        *named_columns(in_crowd="any(filed > 2)")
    )


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, star_edges: DataFrame
) -> DataFrame:
    """Return the text of each node in a shared bucket.

    Texts are shuffled instead of their shingle sets because hashes do not compress.
    """
    candidate_nodes = nodes.select(*DOC_KEY_COLUMNS, "node").join(
        star_edges.groupBy("node").agg(*named_columns(in_crowd="any(in_crowd)")), "node"
    )
    return stored(
        first_per_key(texts, DOC_KEY_COLUMNS, ["doc_id"])
        .join(candidate_nodes, DOC_KEY_COLUMNS)
        .select("node", "in_crowd", "text")
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = shingle_sets(Ragged.of_bytes(batch["text"]), shingle_words)
            yield batch["node"], Ragged(
                sets.values.view(np.int64), sets.offsets
            ).to_lists()

    return map_batches(
        texts.select("node", "text"),
        shingle_batches,
        "node BIGINT, shingles ARRAY<BIGINT>",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    def meets_jaccard_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= percent * (
            len(left) + len(right) - intersection_size
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            distinct_texts, inverse_indices = Ragged.of_bytes(
                pa.concat_arrays([batch["text"], batch["theirs"]])
            ).distinct()
            sets = list(shingle_sets(distinct_texts, shingle_words))
            is_match = [
                meets_jaccard_threshold(sets[i], sets[j])
                for i, j in inverse_indices.reshape(2, -1).T
            ]
            yield batch.select(["node", "other"]).filter(
                np.array(is_match, bool)
            ).columns

    pairs = stored(
        pairs.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        ).distinct()
    )
    if pairs.isEmpty():
        return pairs
    text_pairs = pairs.join(
        texts.selectExpr("node AS other", "text AS theirs"), "other"
    ).join(texts, "node")
    return stored(
        map_batches(
            text_pairs.select("node", "other", "text", "theirs"),
            verify_batches,
            "node BIGINT, other BIGINT",
        )
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").select(
        *df.columns, *named_columns(component="coalesce(root, node)")
    )
