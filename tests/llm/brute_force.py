"""Brute-force reference implementations of the corpus operators, over ``(doc_id, text)`` pairs with unique IDs."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Corpus = list[tuple[int, str | None]]


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compute_similarity_clusters(corpus: Corpus, percent: int = 75) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component."""
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in corpus}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_doc.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    clusters = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (left, right), overlap in overlaps.items():
        if (
            100 * overlap
            >= percent
            * (len(shingles_by_doc[left]) + len(shingles_by_doc[right]) - overlap)
            and right not in clusters[left]
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def find_repeated_spans(
    corpus: Corpus, match_bytes: int = 100
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(corpus):
        content = (text or "").encode()
        removal_mask = [False] * len(content)
        for start in range(len(content) - match_bytes + 1):
            if content[start : start + match_bytes] in seen:
                removal_mask[start : start + match_bytes] = [True] * match_bytes
            seen.add(content[start : start + match_bytes])
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], remaining_bytes
    return results


def best_fit_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return the bin loads from best-fit decreasing packing, in ascending order."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)
