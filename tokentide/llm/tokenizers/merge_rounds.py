"""Vectorised byte-pair encoding (BPE) merges over a batch of words.

All words are stored in one flat symbol array. Each round finds the lowest-ranked pair of every word
with a segmented minimum, merges the leftmost such pair in each word and compacts the array. Words
without a mergeable pair are removed, and rounds repeat until the array is empty.
"""

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from tokentide.llm.arrays.int_map import IntMap
from tokentide.llm.arrays.ragged import Ragged, lengths_to_offsets

_LOW_32_MASK = (1 << 32) - 1
_RANK_MASK = (1 << 63) - 1 - _LOW_32_MASK
_NO_PAIR = _RANK_MASK

# Each merge takes a round that scans the whole word, so longer words use a heap to apply the same merges.
_MAX_SYMBOLS_IN_ROUNDS = 256


class Merge(NamedTuple):
    """A rule replacing adjacent ``left`` and ``right`` with ``merged``. Applied by lowest rank, then leftmost."""

    left: int
    right: int
    rank: int
    merged: int


class MergeTable:
    """Lookup table of BPE merges. Each entry packs the rank in the high 32 bits and the merged id in the low 32."""

    def __init__(self, merges: Iterable[Merge]):
        self._entries = {
            left << 32 | right: rank << 32 | merged
            for left, right, rank, merged in merges
        }
        # Most lookups miss, and misses are only cheap at a low load factor.
        self._table = IntMap(4 * len(self._entries))
        self._table.add(
            np.fromiter(self._entries, np.int64),
            np.fromiter(self._entries.values(), np.int64),
        )

    def merge(self, words: Ragged) -> Ragged:
        """Return each word's token ids after applying all merges. Words must be non-empty."""
        is_long = words.lengths > _MAX_SYMBOLS_IN_ROUNDS
        short_indices = np.flatnonzero(~is_long)
        long_indices = np.flatnonzero(is_long)
        results = list(self._rounds(words.take(short_indices), short_indices))
        for word_index, word in zip(long_indices, words.take(long_indices)):
            ids = self._merge_by_heap(word.tolist())
            results.append(([word_index], [len(ids)], ids))
        word_indices, lengths, ids = map(np.concatenate, zip(*results))
        return Ragged(ids.astype("<u4"), lengths_to_offsets(lengths)).take(
            np.argsort(word_indices)
        )

    def _rounds(
        self, words: Ragged, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices, lengths and token ids of the words that finish in each merge round."""
        symbols = words.values.astype(np.int64)
        lengths = words.lengths
        offsets = words.offsets
        pairs = self._pairs_at(symbols, np.arange(len(symbols)))
        while True:
            pairs[offsets[1:] - 1] = _NO_PAIR
            best = np.minimum.reduceat(
                (pairs & _RANK_MASK) | np.arange(len(pairs)), offsets[:-1]
            )
            is_active = best < _NO_PAIR
            keep_mask = np.repeat(is_active, lengths)
            yield word_indices[~is_active], lengths[~is_active], symbols[~keep_mask]
            if not is_active.any():
                return

            positions = best[is_active] & _LOW_32_MASK
            symbols[positions] = pairs[positions] & _LOW_32_MASK
            keep_mask[positions + 1] = False

            positions_in_word = positions - offsets[:-1][is_active]
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols.take(remaining)
            pairs = pairs.take(remaining)
            word_indices = word_indices[is_active]
            lengths = lengths[is_active] - 1
            offsets = lengths_to_offsets(lengths)
            positions = offsets[:-1] + positions_in_word
            stale_positions = np.concatenate([positions - 1, positions])
            pairs[stale_positions] = self._pairs_at(symbols, stale_positions)

    def _pairs_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge entry for the pair starting at each position. Missing entries have all rank bits set."""
        return self._table.get(
            symbols.take(positions) << 32 | symbols.take(positions + 1, mode="clip")
        )

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_candidate(pos: int) -> tuple[int, int, int] | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return None
            entry = self._entries.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            return None if entry is None else (entry >> 32, pos, entry & _LOW_32_MASK)

        heap = list(filter(None, map(get_candidate, range(end))))
        heapify(heap)
        while heap:
            _, pos, merged = best = heappop(heap)
            if best == get_candidate(pos):
                symbols[pos], symbols[next_pos[pos]] = merged, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for candidate in filter(
                    None, (get_candidate(prev_pos[pos]), get_candidate(pos))
                ):
                    heappush(heap, candidate)
        return [symbol for symbol in symbols if symbol is not None]
