"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 12


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stack(cls, *parts: "Ragged") -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, preserving order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = is_run_start(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        run_starts = np.flatnonzero(is_first)
        distinct = Ragged(
            sorted_rows.values[run_starts], np.searchsorted(run_starts, self.offsets)
        )
        return distinct, np.diff(run_starts, append=len(is_first))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        is_nonempty = self.sizes > 0
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting (several times faster on hashes)."""
    sorted_values = np.sort(values)
    return np.compress(is_run_start(sorted_values), sorted_values)


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if not found."""
    if len(sorted_values) == 0:
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    """Yield consecutive row slices limited by ``max_size`` and ``max_rows``.

    A row larger than ``max_size`` gets its own slice.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices to limit the size of intermediate arrays."""
    return iter_bounded_slices(
        pc.binary_length(texts).to_numpy(), max_bytes, SLICE_ROWS
    )


def raw_bytes(values: pa.Array) -> Ragged:
    """Return the bytes of each string or binary value. The input must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )
