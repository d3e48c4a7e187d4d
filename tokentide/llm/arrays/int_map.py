"""An integer-to-integer hash table with vectorized lookups and inserts."""

import numpy as np

from tokentide.llm.arrays.hashing import GOLDEN_GAMMA

MISSING = -1


class IntMap:
    """Open-addressing hash table with linear probing. Keys must be non-negative and size must not exceed ``capacity``."""

    def __init__(self, capacity: int):
        self._bits = (2 * max(capacity, 1) - 1).bit_length()
        self._entries = np.full((1 << self._bits, 2), MISSING, np.int64)
        self.size = 0

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._first_slots(keys)
        stored_keys, values = self._entries.take(slots, axis=0).T
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != MISSING))
        slots = slots[pending]
        while len(pending):
            slots = self._next_slots(slots)
            stored_keys, values[pending] = self._entries.take(slots, axis=0).T
            is_collision = (stored_keys != keys[pending]) & (stored_keys != MISSING)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self.size += len(keys)
        stored_keys, stored_values = self._entries.T
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = stored_keys[slots] == MISSING
            stored_keys[slots[is_empty]] = keys[is_empty]
            is_inserted = stored_keys[slots] == keys
            stored_values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = self._next_slots(slots[~is_inserted])

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)
