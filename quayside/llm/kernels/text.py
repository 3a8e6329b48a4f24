"""Split batches of UTF-8 texts into words and hash them, without a Python object per word.

Words are compared by 64-bit hash, so two distinct words collide with probability about 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.kernels.arrays import (
    RaggedArray,
    counts_to_offsets,
    mix64,
    concat_ranges,
    find_true_runs,
)

OMISSION_MARKER = "[…]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TextBatch:
    """Texts in one contiguous buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary array, treating nulls as empty texts."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lower(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBatch(self.data.lower(), self.bounds)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return (
            RaggedArray(self.flags(class_table), self.bounds)
            .sums(np.int32)
            .astype(np.int64)
        )

    def runs(self, class_table: bytes) -> TextSlices:
        """Return the maximal runs of bytes in a ``byte_class``, such as words or lines."""
        return self.slices(*find_true_runs(self.flags(class_table), self.bounds))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> TextSlices:
        return TextSlices(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def without(
        self, words: TextSlices, spans: Iterable[Sequence[Sequence]]
    ) -> list[str | None]:
        """Replace each text's sorted ``(start, stop)`` word spans with ``OMISSION_MARKER``.

        The result is None for a text with no spans, which avoids copying it.
        """
        redacted_texts = []
        for row, row_spans in enumerate(spans):
            parts = []
            cursor = self.bounds[row]
            offset = words.bounds[row]
            for start, stop, *_ in row_spans:
                parts += [
                    self.data[cursor : words.starts[offset + start]],
                    OMISSION_MARKER.encode(),
                ]
                cursor = words.ends[offset + stop - 1]
            parts.append(self.data[cursor : self.bounds[row + 1]])
            redacted_texts.append(
                b"".join(parts).decode(errors="replace") if row_spans else None
            )
        return redacted_texts


@dataclass(frozen=True)
class TextSlices:
    """Non-empty byte ranges of a ``TextBatch``; text ``i`` has ranges ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def contents(self, selection: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each slice, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
                remaining,
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_indices] - 1) // 8
        slice_indices = np.repeat(long_indices, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[slice_indices] + offsets, lengths[slice_indices] - offsets
        )
        hashes[long_indices] += RaggedArray(
            extra_hashes, counts_to_offsets(extra_chunks)
        ).sums(np.uint64)
        return RaggedArray(hashes, self.bounds)
