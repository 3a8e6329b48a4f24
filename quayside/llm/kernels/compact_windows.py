"""Compact windows (Peng, Wang and Deng, SIGMOD 2023), their interval join, and verification.

Hash a text's tokens and build the Cartesian tree of the hashes. A node at ``centre`` whose subtree
spans ``left`` to ``right`` is a compact window: every passage within that span that includes the
centre has the centre's token as its min-hash. About ``2n / width`` nodes span ``width`` tokens or
more, and together they give the min-hash of every passage of at least that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from quayside.llm.kernels.arrays import (
    RaggedArray,
    counts_to_offsets,
    flag_group_starts,
    mix64,
    concat_ranges,
)


def find_compact_windows(hashes: RaggedArray, width: int) -> tuple[np.ndarray, ...]:
    """Return ``(row, left, centre, right)`` for the nodes that span at least ``width`` tokens.

    Positions are relative to the row start, and ``right`` is inclusive. Hashes are compared by their
    upper 32 bits; on a tie, the leftmost becomes the parent.
    """
    position_mask = np.uint64(0xFFFFFFFF)
    keys = hashes.values & ~position_mask | np.arange(
        len(hashes.values), dtype=np.uint64
    )
    # A node is wide enough if it is the minimum of some window of ``width`` tokens. Its ancestors
    # then qualify too, so the top of the tree can be built from these nodes alone.
    starts = concat_ranges(hashes.bounds[:-1], np.maximum(hashes.counts - width + 1, 0))
    minima = _sliding_minima(keys, width)[starts]
    nodes = minima[flag_group_starts(minima)]
    centres = (nodes & position_mask).astype(np.int64)
    left_ancestors, right_ancestors = _find_enclosing_ancestors(nodes.tolist())

    rows = np.searchsorted(hashes.bounds, centres, "right") - 1
    row_starts = hashes.bounds[rows]
    row_ends = hashes.bounds[rows + 1]
    limits = np.append(centres, [len(keys), -1])
    left = np.maximum(limits[left_ancestors] + 1, row_starts)
    right = np.minimum(limits[right_ancestors], row_ends) - 1
    return rows, left - row_starts, centres - row_starts, right - row_starts


def join_intervals(
    hash_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    sources: np.ndarray,
    shifts: np.ndarray,
    tolerance: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join intervals across hash functions. Intervals of the same function must be disjoint.

    Returns the boundaries of the elementary segments and two (hash function, segment) matrices: the
    covering interval's index, or -1, and its vote count. An interval gets a vote from each covering
    interval, itself included, with the same source and a shift within ``tolerance``.
    """
    boundaries = np.sort(np.concatenate([starts, stops]))
    boundaries = boundaries[flag_group_starts(boundaries)]
    first_segments = np.searchsorted(boundaries, starts)
    segment_counts = np.searchsorted(boundaries, stops) - first_segments
    interval_ids = np.repeat(np.arange(len(starts)), segment_counts)
    covering_ids = np.full((hash_ids.max() + 1, len(boundaries) - 1), -1)
    covering_ids[
        hash_ids[interval_ids], concat_ranges(first_segments, segment_counts)
    ] = interval_ids
    is_covered = covering_ids >= 0
    source = sources[covering_ids]
    shift = shifts[covering_ids]
    is_aligned = (source[:, None] == source) & (
        np.abs(shift[:, None] - shift) <= tolerance
    )
    return (
        boundaries,
        covering_ids,
        (is_aligned & is_covered & is_covered[:, None]).sum(axis=1),
    )


def flag_similar_windows(
    query: np.ndarray, target: np.ndarray, width: int, threshold: Fraction
) -> np.ndarray:
    """Flag the aligned windows of ``width`` tokens whose Jaccard similarity meets ``threshold``."""
    union = count_distinct_per_window(
        np.column_stack([query, target]).ravel(), 2 * width
    )[::2]
    overlap = (
        count_distinct_per_window(query, width)
        + count_distinct_per_window(target, width)
        - union
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def find_overlap_bounds(
    query: np.ndarray, target: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Locate the first and last query token of each range that occur in the same target range."""
    first_positions = starts.copy()
    last_positions = starts + lengths - 1
    for cursors, step in ((first_positions, 1), (last_positions, -1)):
        active = np.arange(len(cursors))
        while len(active := active[query[cursors[active]] != target[cursors[active]]]):
            counts = lengths[active]
            is_match = target[concat_ranges(starts[active], counts)] == np.repeat(
                query[cursors[active]], counts
            )
            active = active[
                ~np.logical_or.reduceat(is_match, counts_to_offsets(counts)[:-1])
            ]
            cursors[active] += step
    return first_positions, last_positions


def flag_equal_windows(query: np.ndarray, target: np.ndarray, width: int) -> np.ndarray:
    """Flag the aligned windows of ``width`` tokens that are identical in both sequences."""
    cumulative_mismatches = counts_to_offsets(query != target)
    return cumulative_mismatches[width:] == cumulative_mismatches[:-width]


def count_distinct_per_window(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in each sliding window of ``width`` tokens."""
    order, sorted_tokens = _stable_sort(tokens)
    earlier, later = order[:-1], order[1:]
    duplicates = np.flatnonzero(
        (sorted_tokens[:-1] == sorted_tokens[1:]) & (later - earlier < width)
    )
    entering = np.bincount(
        np.maximum(later[duplicates] - width + 1, 0), None, len(tokens)
    )
    leaving = np.bincount(earlier[duplicates] + 1, None, len(tokens))
    return width - np.cumsum(entering - leaving)[: max(len(tokens) - width + 1, 0)]


def min_distinct_per_token(tokens: RaggedArray, width: int) -> np.ndarray:
    """Return each token's minimum distinct count over the windows in its row that cover it."""
    starts = concat_ranges(tokens.bounds[:-1], tokens.counts - width + 1)
    distinct_counts = np.full(len(tokens.values) + width - 1, width)
    distinct_counts[starts + width - 1] = count_distinct_per_window(
        tokens.values, width
    )[starts]
    return _sliding_minima(distinct_counts, width)


def generate_prefix_probes(
    tokens: np.ndarray,
    starts: np.ndarray,
    costs: np.ndarray,
    min_sizes: np.ndarray,
    width: int,
    threshold: Fraction,
) -> Iterator[tuple[int, list[int]]]:
    """Yield prefix-filter probes as a token position and the window ``starts`` that use it.

    Any similar window contains at least one of a window's probe tokens. Tokens are considered in
    ascending cost order. A token is probed if a candidate missing all earlier tokens could still
    meet the threshold, given ``min_sizes``, the minimum set size of a window with that token.
    Zero-cost tokens occur in no candidate and are skipped.
    """
    order = np.lexsort((tokens, costs))
    is_group_start = flag_group_starts(tokens[order])
    ranks = np.empty(len(tokens), np.int32)
    ranks[order] = np.cumsum(is_group_start) - 1
    positions = order[is_group_start][
        np.sort(ranks[starts[:, None] + np.arange(width)], axis=1)
    ]
    is_first = np.diff(positions, axis=1, prepend=-1) != 0
    prefix_sizes = np.cumsum(is_first, axis=1)
    max_overlap = prefix_sizes[:, -1:] - prefix_sizes + 1
    min_union = prefix_sizes[:, -1:] + np.maximum(min_sizes[positions] - max_overlap, 0)
    can_match = max_overlap * threshold.denominator >= min_union * threshold.numerator
    is_probe = is_first & can_match & (costs[positions] > 0)
    probe_starts, positions = starts[np.nonzero(is_probe)[0]], positions[is_probe]
    return (
        (position, probe_starts[positions == position].tolist())
        for position in set(positions.tolist())
    )


def find_best_matches(
    query: np.ndarray,
    starts: np.ndarray,
    target: np.ndarray,
    width: int,
    threshold: Fraction,
) -> np.ndarray:
    """Compare the query windows at ``starts`` with every target window.

    Returns three rows: the starts that have a similar target window, and the query positions of the
    first and last token that each shares with its best match.
    """
    single_pair = (
        RaggedArray(values, np.array([0, len(values)]))
        for values in (query, starts, target)
    )
    return find_pairwise_matches(*single_pair, width, threshold)[1:]


def find_pairwise_matches(
    queries: RaggedArray,
    starts: RaggedArray,
    targets: RaggedArray,
    width: int,
    threshold: Fraction,
) -> np.ndarray:
    """Compute ``find_best_matches`` for a batch of pairs, prepending a row of pair indices.

    Intermediate arrays hold one entry per combination of a start and a token in its pair.
    """
    pair_ids = starts.owners
    offsets = np.arange(width)
    keys = np.concatenate(
        [mix64(side.values, side.owners) for side in (queries, targets)]
    )
    order, sorted_keys = _stable_sort(keys)
    is_first = flag_group_starts(sorted_keys)
    query_len = len(queries.values)
    ids = np.empty_like(order)
    gaps = np.empty_like(order)
    ids[order] = order[is_first][np.cumsum(is_first) - 1]
    gaps[order] = np.where(
        is_first, width, np.minimum(np.diff(order, prepend=0), width)
    )
    # A token's id is its first position in the query row (1-based), or 0 if it is absent.
    query_token_ids = ids[:query_len] - queries.bounds[queries.owners] + 1
    ids = np.where(
        ids[query_len:] < query_len,
        ids[query_len:] - queries.bounds[targets.owners] + 1,
        0,
    )
    # A target token counts in the windows that start at it or up to ``lookbacks`` positions earlier.
    lookbacks = np.minimum(gaps[query_len:] - 1, concat_ranges(0, targets.counts))
    target_sizes = _count_covering_ranges(
        np.arange(len(lookbacks)), lookbacks, len(lookbacks)
    )

    slots = counts_to_offsets(queries.counts[pair_ids] + 1)
    window_slots = (
        slots[:-1, None]
        + query_token_ids[(queries.bounds[pair_ids] + starts.values)[:, None] + offsets]
    )
    bitmap = np.zeros(slots[-1], bool)
    bitmap[window_slots] = True
    lengths = targets.counts[pair_ids]
    positions = concat_ranges(targets.bounds[pair_ids], lengths)
    window_ids = np.repeat(np.arange(len(pair_ids)), lengths)
    hits = np.flatnonzero(bitmap[slots[window_ids] + ids[positions]])
    overlap = _count_covering_ranges(hits, lookbacks[positions[hits]], len(positions))
    sizes = RaggedArray(bitmap, slots).sums()
    candidates = np.flatnonzero(
        overlap * threshold.denominator >= sizes[window_ids] * threshold.numerator
    )
    candidates = candidates[
        positions[candidates] + width
        <= targets.bounds[pair_ids[window_ids[candidates]] + 1]
    ]
    overlap = overlap[candidates]
    positions = positions[candidates]
    window_ids = window_ids[candidates]
    union = sizes[window_ids] + target_sizes[positions] - overlap
    matches = np.flatnonzero(
        overlap * threshold.denominator >= union * threshold.numerator
    )
    matches = matches[
        np.lexsort((-overlap[matches] / union[matches], window_ids[matches]))
    ]
    best_matches = matches[flag_group_starts(window_ids[matches])]

    matched_windows = window_ids[best_matches]
    bitmap = np.zeros_like(bitmap)
    bitmap[
        slots[matched_windows, None] + ids[positions[best_matches, None] + offsets]
    ] = True
    is_shared = bitmap[window_slots[matched_windows]]
    matched_starts = starts.values[matched_windows]
    last_shared = matched_starts + width - 1 - is_shared[:, ::-1].argmax(axis=1)
    return np.stack(
        [
            pair_ids[matched_windows],
            matched_starts,
            matched_starts + is_shared.argmax(axis=1),
            last_shared,
        ]
    )


def _count_covering_ranges(
    ends: np.ndarray, lookbacks: np.ndarray, size: int
) -> np.ndarray:
    """Count the ranges ``[end - lookback, end]`` covering each position. Ends must be distinct."""
    deltas = np.bincount(ends - lookbacks, None, size + 1)
    deltas[ends + 1] -= 1
    return np.cumsum(deltas[:-1])


def _stable_sort(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and the sorted tokens.

    Tokens of up to 32 bits are packed with their position into one integer, which sorts faster.
    """
    if tokens.itemsize > 4:
        order = np.argsort(tokens, kind="stable")
        return order, tokens[order]
    keys = np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens)))
    return keys & 0xFFFFFFFF, keys >> 32


def _sliding_minima(keys: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys


def _find_enclosing_ancestors(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's nearest left and right ancestors in the Cartesian tree of the keys.

    The stack holds the tree's right spine. A missing ancestor is -1 (left) or ``len(keys)`` (right).
    """
    left_ancestors = []
    right_ancestors = [len(keys)] * len(keys)
    stack = []
    for node, key in enumerate(keys):
        while stack and keys[stack[-1]] > key:
            right_ancestors[stack.pop()] = node
        left_ancestors.append(stack[-1] if stack else -1)
        stack.append(node)
    return np.array(left_ancestors, np.int64), np.array(right_ancestors, np.int64)
