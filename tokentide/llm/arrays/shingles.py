"""Word tokenization, shingling and MinHash signatures for batches of texts."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np

from tokentide.llm.arrays.hashing import (
    GOLDEN_GAMMA,
    hash_slices,
    mix64,
    random_uint64s,
)
from tokentide.llm.arrays.ragged import Ragged, run_start_mask

WHITE_SPACE = b" \t\n\v\f\r"

_MAX_UINT64 = np.iinfo(np.uint64).max


def find_words(
    texts: Ragged, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the ASCII-lowercased bytes, each text's word offsets into them, and the length of every word."""
    translation = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )
    data = np.frombuffer(texts.values.tobytes().translate(translation), np.uint8)
    in_word = data != ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    return (
        data,
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        inclusive_ends + 1 - starts,
    )


def shingle_sets(texts: Ragged, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    data, word_starts, word_lengths = find_words(texts)
    padding = shingle_words - 1
    word_hashes = np.insert(
        hash_slices(data, word_starts.values, word_lengths),
        np.repeat(word_starts.stops, padding),
        0,
    )
    window_hashes = np.zeros(max(len(word_hashes) - padding, 0), np.uint64)
    for offset in range(shingle_words):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += word_hashes[offset : offset + len(window_hashes)]

    shingle_counts = np.maximum(word_starts.lengths - padding, word_starts.lengths > 0)
    shingles = Ragged.of_slices(
        mix64(window_hashes),
        word_starts.starts + padding * np.arange(len(word_starts)),
        shingle_counts,
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = run_start_mask(shingles.values)
    is_first_occurrence[shingles.starts[shingle_counts > 0]] = True
    return shingles.keep(is_first_occurrence)


def compute_minhashes(sets: Ragged, num_permutations: int) -> np.ndarray:
    """Compute the MinHash signature of each set. Empty sets match only other empty sets.

    Each permutation is ``(a * x + b) mod 2**64`` for a random odd ``a``. In this multiply-add family,
    the high-order bits, which determine the minimum, form a universal hash.
    """
    signatures = np.empty((num_permutations, len(sets)), np.uint64)
    permuted = Ragged(np.empty_like(sets.values), sets.offsets)
    for i, (multiplier, increment) in enumerate(
        random_uint64s(2 * num_permutations).reshape(-1, 2)
    ):
        np.multiply(sets.values, multiplier | 1, out=permuted.values)
        np.add(permuted.values, increment, out=permuted.values)
        signatures[i] = permuted.reduce(np.minimum, _MAX_UINT64)
    return signatures.T
