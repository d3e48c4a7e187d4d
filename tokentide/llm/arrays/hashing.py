"""Fast, non-cryptographic 64-bit hashes of byte strings that are deterministic across machines."""

import numpy as np

from tokentide.llm.arrays.ragged import lengths_to_offsets, concat_ranges

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def random_uint64s(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudo-random sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


class LittleEndianReader:
    """Reads up to eight bytes from any offset as one little-endian integer."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.everywhere = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def at(self, starts: np.ndarray | slice, lengths: np.ndarray | int) -> np.ndarray:
        return self.everywhere[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice of ``data``. Slices must be non-empty."""
    reader = LittleEndianReader(data)
    hashes = (
        mix64(reader.at(starts, lengths)) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_words = reader.at(
        np.repeat(starts[long_indices], tail_counts) + offsets,
        np.repeat(lengths[long_indices], tail_counts) - offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(mix64(tail_words) + offsets.astype(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte window at each start offset. Memory use is independent of ``length``."""
    reader = LittleEndianReader(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes + GOLDEN_GAMMA + reader.at(starts + offset, length - offset)
        )
    return hashes


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Hash along the last axis, using a different seed for each index on the second-to-last axis."""
    hashes = random_uint64s(values.shape[-2])
    for column in np.moveaxis(values, -1, 0):
        hashes = mix64(hashes + column)
    return hashes
