"""Signatures for exact set-similarity joins by partitioning the universe (Deng et al., VLDB 2015).

Two sets that meet a Jaccard threshold differ in at most H tokens. Hash all tokens into segments and
allocate 0, 1 or 2 units to each segment, H + 1 in total. By the pigeonhole principle, some segment
then has fewer differing tokens than units: its two subsets are equal or differ by one deletion.
Any allocation is correct, so each set uses the one that produces the fewest candidates.

The number of segments depends on the size band, ``floor(log2(size))``. A set is indexed in its own
band, and probes that band and any lower bands that could contain a similar set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from quayside.llm.kernels.arrays import (
    RaggedArray,
    counts_to_offsets,
    flag_group_starts,
    mix64,
    hash_windows,
)
from quayside.llm.kernels.text import NON_WHITESPACE, TextBatch


def build_shingle_sets(texts: TextBatch, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's word shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    word_hashes = texts.lower().runs(NON_WHITESPACE).hashes()
    shingles = word_hashes.windows(width)
    is_short = (word_hashes.counts > 0) & (shingles.counts == 0)
    short_hashes = [
        hash_windows(row, len(row))[0]
        for row in word_hashes.take(np.flatnonzero(is_short))
    ]
    values = np.insert(
        shingles.values,
        shingles.bounds[:-1][is_short],
        np.array(short_hashes, np.uint64),
    )
    sets = RaggedArray(values, counts_to_offsets(shingles.counts + is_short))
    for row in sets:
        row.sort()
    return sets.where(flag_group_starts(sets.values, sets.owners))


@dataclass(frozen=True)
class Segments:
    """A batch of sets partitioned into the segments of one band. A cell is one segment of one set."""

    band: int
    per_set: int
    rows: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray
    signatures: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each token, the signature of its cell with that token removed."""
        return self.signatures[self.cells] - self.tokens

    def filled_cells(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.cells))


@dataclass(frozen=True)
class PartitionScheme:
    """The size bands, segments and unit budgets for a Jaccard threshold."""

    threshold: Fraction

    def similar(self, overlap, total_size):
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def bands(self, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each band in use, with the rows that are indexed in it or probe it."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_match_size = -(-sizes * numerator // denominator)
        for band in range(int(sizes.max(initial=0)).bit_length()):
            if len(
                rows := np.flatnonzero(
                    (sizes >= 1 << band) & (min_match_size < 2 << band)
                )
            ):
                yield band, rows

    def units(self, sizes: np.ndarray | int, band: int) -> np.ndarray:
        """Return one plus the maximum symmetric difference size with a match found in the band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_band_size = (2 << band) - 1
        max_match_size = np.where(
            sizes > max_band_size, max_band_size, sizes * denominator // numerator
        )
        return (denominator - numerator) * (sizes + max_match_size) // (
            denominator + numerator
        ) + 1

    def segment_count(self, band: int) -> int:
        """Return the band's maximum unit budget plus headroom, so allocation can choose segments."""
        return int(self.units((2 << band) - 1, band)) * 9 // 8 + 4

    def cut(self, sets: RaggedArray) -> Iterator[Segments]:
        """Partition the sets into segments per band. A signature is a salted sum of token hashes."""
        for band, rows in self.bands(sets.counts):
            num_segments = self.segment_count(band)
            band_sets = sets.take(rows)
            segment_ids = (band_sets.values >> np.uint64(32)) * np.uint64(
                num_segments
            ) >> np.uint64(32)
            cells = band_sets.owners * num_segments + segment_ids.astype(np.int64)
            signatures = np.tile(mix64(np.arange(num_segments), band), len(rows))
            np.add.at(signatures, cells, band_sets.values)
            yield Segments(
                band, num_segments, rows, band_sets.values, cells, signatures
            )


def allocate_units(
    equal_costs: np.ndarray, deletion_costs: np.ndarray, num_units: int
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 units to each segment in order of marginal cost.

    The cost of a segment's first unit is the number of indexed sets with an equal subset. The cost
    of its second is the number whose subset differs by one deletion.
    """
    marginal_costs = np.concatenate(
        [equal_costs, np.maximum(equal_costs, deletion_costs)]
    )
    cheapest = np.argsort(marginal_costs, kind="stable")[:num_units]
    return np.bincount(cheapest % len(equal_costs), minlength=len(equal_costs))
