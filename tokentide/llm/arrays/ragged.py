"""Ragged arrays: variable-length rows stored as a flat values array plus offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Create a zero-copy view of a string or binary column's bytes. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Create a ragged array by copying each slice of ``values`` into a row."""
        return cls(
            values.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def stops(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        return Ragged.of_slices(
            self.values, self.starts.take(indices), self.lengths.take(indices)
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(
            self.values.take(positions), np.searchsorted(positions, self.offsets)
        )

    def reduce(self, ufunc: np.ufunc, fill_value: float) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning ``fill_value`` for empty rows."""
        results = np.full(len(self), fill_value, self.values.dtype)
        is_nonempty = self.lengths > 0
        results[is_nonempty] = ufunc.reduceat(self.values, self.starts[is_nonempty])
        return results

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Dictionary-encode the rows, returning the distinct byte rows and each row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return Ragged.of_bytes(encoded.dictionary), encoded.indices.to_numpy().astype(
            np.int64
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
