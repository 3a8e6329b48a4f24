"""Hashing, ragged arrays, counting and lookups on NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash integers to well-distributed uint64 values. The mapping is bijective for a given salt."""
    offset = (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64
    mixed = values.astype(np.uint64, copy=False) + offset
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at ``breaks``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The values must already be hashes."""
    values = values.astype(np.uint64, copy=False)
    num_windows = max(len(values) - width + 1, 0)
    combined = values[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += values[offset : offset + num_windows]
    return mix64(combined, width)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        counts = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            counts_to_offsets(counts),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), as_signed(self.values)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def take(self, indices: np.ndarray) -> RaggedArray:
        counts = self.counts[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], counts)],
            counts_to_offsets(counts),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def windows(self, width: int) -> RaggedArray:
        """Apply ``hash_windows`` to each row. Rows shorter than ``width`` become empty."""
        counts = np.maximum(self.counts - width + 1, 0)
        window_starts = concat_ranges(self.bounds[:-1], counts)
        return RaggedArray(
            hash_windows(self.values, width)[window_starts], counts_to_offsets(counts)
        )


def as_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned integers as signed, since Spark has no unsigned types."""
    return values.view(f"i{values.itemsize}") if values.dtype.kind == "u" else values


def iter_partial_counts(
    batches: Iterable[np.ndarray], capacity: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial ``(keys, counts)`` for a stream of keys, buffering about ``capacity`` keys."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        buffer.append(np.unique(batch, return_counts=True))
        if sum(len(keys) for keys, _ in buffer) > capacity:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0][0]) > capacity // 2:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(flag_group_starts(keys[order]))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


class SlotTable:
    """A fixed-size, direct-mapped hash table. On a collision, the newer key evicts the older one.

    Because entries can be evicted, callers need a fallback for lookup misses.
    """

    def __init__(self, bits: int, dtype: type) -> None:
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.zeros(1 << bits, dtype)
        # Mark empty slots with a key that hashes elsewhere. Key 0 hashes to slot 0, so use 1 there.
        self._keys[0] = 1

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SlotTable:
        """Build a table with two to four slots per key. Pass the highest-priority keys last."""
        table = cls(len(keys).bit_length() + 1, values.dtype)
        table.put(keys.astype(np.uint64), values)
        return table

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        slots = self._slots(keys)
        self._keys[slots], self._values[slots] = keys, values

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values and a mask of the keys found. Values for missing keys are arbitrary."""
        slots = self._slots(keys)
        return self._values[slots], self._keys[slots] == keys

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return as_signed((keys * GOLDEN_RATIO_64) >> self._shift)
