"""Prefix-free parsing and suffix sorting based on it.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash selects
trigger strings. A phrase spans from one trigger through the next, so no phrase suffix longer than a
trigger is a prefix of another. Text suffixes can therefore be ordered by their phrase suffixes in the
dictionary of distinct phrases, with ties broken by the parse suffix that follows. Repetitive text has
a small dictionary, so most of its suffixes are never sorted as strings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tokentide.llm.arrays.hashing import LittleEndianReader
from tokentide.llm.arrays.ragged import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)

_HASH_BASE = 0x9E3779B1
_MAX_NGRAM_BYTES = 8


class Phrases(NamedTuple):
    """A batch's phrases in order: text index, start and closing trigger offsets in the batch, and window count."""

    texts: np.ndarray
    starts: np.ndarray
    closing_triggers: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray) -> "Phrases":
        return Phrases(*(field[selection] for field in self))

    def numbers(self) -> np.ndarray:
        """Return the index of each phrase within its text."""
        return concat_ranges(0, np.bincount(self.texts))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts so that each window of ``match_bytes`` contains the trigger that closes its phrase.

    A string is a trigger if its first or last n-gram has the minimum rolling hash (closed syncmers,
    Edgar 2021). Unlike selecting hashes that are zero modulo some number, this bounds the gap between
    triggers. Identical windows therefore always share a trigger, which can serve as a grouping key.
    """

    match_bytes: int

    def __post_init__(self):
        if self.match_bytes < 4:
            raise ValueError("A match must be at least 4 bytes long.")

    @property
    def gram_bytes(self) -> int:
        return min(_MAX_NGRAM_BYTES, 1 << (self.match_bytes // 4).bit_length() - 1)

    @property
    def trigger_bytes(self) -> int:
        return (self.match_bytes + self.gram_bytes) // 2

    def parse(self, texts: Ragged) -> Phrases:
        """Return the phrases in which at least one complete window starts."""
        triggers = self._triggers(texts.values)
        text_indices = Ragged(
            triggers, np.searchsorted(triggers, texts.offsets)
        ).row_numbers()
        starts = np.maximum(np.append(0, triggers)[:-1], texts.starts[text_indices])
        window_counts = (
            np.minimum(triggers, texts.stops[text_indices] - self.match_bytes + 1)
            - starts
        )
        return Phrases(text_indices, starts, triggers, window_counts).take(
            window_counts > 0
        )

    def repeated_windows(self, excerpts: Ragged, trigger_offsets: np.ndarray) -> Ragged:
        """Return, for each excerpt, the offsets of windows that also occur in an earlier excerpt.

        An excerpt covers all windows that start in one phrase; ``trigger_offsets`` gives the byte offset of
        its closing trigger. Suffixes are sorted on their first ``match_bytes``, making duplicates adjacent.
        """
        dictionary, parse = Ragged.of_slices(
            excerpts.values, excerpts.starts, trigger_offsets + self.trigger_bytes
        ).distinct()
        suffix_counts = dictionary.lengths - self.trigger_bytes
        suffix_starts = concat_ranges(dictionary.starts, suffix_counts)
        suffix_lengths = np.repeat(dictionary.stops, suffix_counts) - suffix_starts
        dictionary_ranks = rank_byte_slices(
            dictionary.values, suffix_starts, suffix_lengths
        )
        parse_ranks, parse_classes = self._order_parse(excerpts, trigger_offsets)

        window_counts = excerpts.lengths - self.match_bytes + 1
        windows = Ragged(
            concat_ranges(0, window_counts), lengths_to_offsets(window_counts)
        )
        excerpt_indices = windows.row_numbers()
        window_dict_ranks = dictionary_ranks[
            lengths_to_offsets(suffix_counts)[parse][excerpt_indices] + windows.values
        ]
        window_parse_ranks = parse_ranks[excerpt_indices]
        sort_order = np.argsort(window_dict_ranks * len(excerpts) + window_parse_ranks)

        bytes_after_phrase = (
            self.match_bytes
            - self.trigger_bytes
            - trigger_offsets[excerpt_indices]
            + windows.values
        )
        continuation_classes = parse_classes[bytes_after_phrase, window_parse_ranks]
        run_starts = np.flatnonzero(
            run_start_mask(window_dict_ranks[sort_order])
            | run_start_mask(continuation_classes[sort_order])
        )
        runs = Ragged(
            excerpt_indices[sort_order], np.append(run_starts, len(excerpt_indices))
        )
        is_duplicate = np.empty(len(excerpt_indices), bool)
        is_duplicate[sort_order] = runs.values > np.repeat(
            runs.reduce(np.minimum, 0), runs.lengths
        )
        return windows.keep(is_duplicate)

    def _order_parse(
        self, excerpts: Ragged, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array rank of the parse suffix after each phrase, and the ranks' equivalence classes.

        Parse suffixes are sorted by their underlying text, limited to the bytes that a window can cover.
        Two ranks have the same class in row ``n`` if their suffixes share the first ``n`` bytes.
        """
        max_depth = self.match_bytes - self.trigger_bytes
        suffix_starts = excerpts.starts + trigger_offsets + self.trigger_bytes
        lengths = excerpts.stops - suffix_starts
        suffix_array = np.argsort(
            rank_byte_slices(excerpts.values, suffix_starts, lengths)
        )

        padded = np.append(excerpts.values, np.zeros(max_depth, np.uint8))
        prefixes = np.lib.stride_tricks.sliding_window_view(padded, max_depth)[
            suffix_starts[suffix_array]
        ]
        prefixes *= np.arange(max_depth) < lengths[suffix_array, None]
        mismatches = prefixes != np.roll(prefixes, 1, axis=0)
        mismatches[:, -1] = True
        classes = np.cumsum(
            mismatches.argmax(axis=1) < np.arange(max_depth)[:, None],
            axis=1,
            dtype=np.int32,
        )
        return np.argsort(suffix_array), classes

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.trigger_bytes:
            return np.zeros(0, np.int64)
        hashes, width = data * np.uint32(_HASH_BASE), 1
        while width < self.gram_bytes:
            hashes = (
                hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
                + hashes[width:]
            )
            width *= 2

        ngram_count = self.trigger_bytes - self.gram_bytes + 1
        min_hashes, width = hashes, 1
        while step := min(width, ngram_count - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        return np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[ngram_count - 1 :])
        )


def rank_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the number of slices that sort strictly before each slice, treating all as zero-padded.

    Uses an MSD radix sort: each pass reads the next few bytes of only the slices that are still tied.
    """
    reader = LittleEndianReader(np.append(data, np.uint8(0)))
    step = (64 - max(len(starts), 1).bit_length()) // 8
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        remaining_bytes = np.maximum(lengths[tied] - depth, 0)
        digits = (
            reader.at(
                np.minimum(starts[tied] + depth, len(data)), remaining_bytes
            ).byteswap()
            >> 64 - 8 * step
        )
        keys = ranks[tied].view(np.uint64) << 8 * step | digits
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]

        groups = Ragged(
            remaining_bytes[order],
            np.append(np.flatnonzero(run_start_mask(keys)), len(keys)),
        )
        old_ranks = (keys[groups.starts] >> 8 * step).view(np.int64)
        new_ranks = (
            old_ranks
            + groups.starts
            - np.maximum.accumulate(groups.starts * run_start_mask(old_ranks))
        )
        ranks[tied] = np.repeat(new_ranks, groups.lengths)
        tied = tied[
            np.repeat(
                (groups.lengths > 1) & (groups.reduce(np.maximum, 0) > step),
                groups.lengths,
            )
        ]
        depth += step
    return ranks
