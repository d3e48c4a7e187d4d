"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a segment tree over
remaining capacities finds the best-fitting open bin in logarithmic time. Items of equal length are
interchangeable, as are bins with equal remaining capacity, so each lookup here places a batch of items.
The result matches item-by-item packing, but the planning cost does not grow with the corpus.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of equal-length items to consecutive bins, ``per_bin`` each, starting at ``first_rank``."""

    length: int
    first_rank: int
    items: int
    per_bin: int
    first_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins, indexed by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting bin range for ``length`` as ``(free_space, bins)``, or return None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``length_counts[length]`` items of each length, with bins numbered from 0.

    Each length adds at most two bin ranges, and a bin holds at most ``sqrt(2 * capacity)`` distinct
    lengths. This bounds the plan at ``(2 * capacity) ** 1.5`` placements; a few per length is typical.
    """
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Lengths must be from 1 to {capacity}.")
    open_bins, bins_used = OpenBins(capacity), 0
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while num_remaining := length_counts[length] - num_placed:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(bins_used, bins_used + num_remaining),
            )
            # Adding an item makes a bin an even better fit, so fill it with as many items as it can hold.
            per_bin = min(free_space // length, num_remaining)
            assigned_bins = bins[: num_remaining // per_bin]
            yield Placement(
                length,
                num_placed,
                per_bin * len(assigned_bins),
                per_bin,
                assigned_bins.start,
                capacity - free_space,
            )
            num_placed += per_bin * len(assigned_bins)
            open_bins.add(free_space - per_bin * length, assigned_bins)
            if best_fit:
                open_bins.add(free_space, bins[len(assigned_bins) :])
            else:
                bins_used = assigned_bins.stop
