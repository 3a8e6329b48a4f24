"""Exact similarity search over text segments for passages that match an earlier document.

Identical passages are joined on their fingerprint. The rest use prefix filtering: a similar passage
can be missing only a few shingles, so each passage probes with its rarest ones, and shingles absent
from all earlier documents need no lookup. Each probed posting list is scanned in rounds of
increasing size, until the passage is matched or the list is exhausted. As a result, n variants of
one text take about n comparisons, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    posexplode,
    struct,
    xxhash64,
)

from quayside.llm import frames
from quayside.llm.kernels import compact_windows as kernel
from quayside.llm.kernels.arrays import (
    RaggedArray,
    counts_to_offsets,
    flag_group_starts,
    concat_ranges,
    hash_windows,
)
from quayside.llm.token_holders import TokenStats, map_with_token_stats
from quayside.operators.joins import spread_join
from quayside.sources.scratch import Staged

# Factor by which the scan depth into each posting list grows per round.
ROUND_GROWTH_FACTOR = 8

# Target number of (passage start, token) combinations compared per batch.
_CELLS_PER_BATCH = 1 << 17

_SEGMENT_KEYS = ["doc_id", "base"]
_INDEX_SCHEMA = (
    "doc_id long, base int, tokens array<long>, turns array<long>, last_turn long, "
    "sizes array<int>, passages array<struct<start: int, fingerprint: long>>, "
    "probes array<struct<token: long, holders: long, starts: array<int>, largest: int>>"
)
_MATCH_SCHEMA = "doc_id long, base int, start int, source long, first int, last int"


def find_earlier_matches(segments: Staged, width: int, threshold: Fraction) -> Staged:
    """Find passages that match a passage in an earlier document.

    Each segment holds a document's shingle ``tokens`` starting at offset ``base``. A passage is a
    window of ``width`` tokens, at least ``fewest`` of them distinct. Any passage can be a source or
    be matched exactly; those flagged as ``open`` are also matched by similarity.

    Returns one row per matched passage: ``doc_id``, ``source``, and the positions of the ``first``
    and ``last`` shared shingles.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> Staged:
            return stack.enter_context(frames.settle(df))

        hashed = replace(
            segments, rows=segments.rows.withColumn("draw", xxhash64("doc_id"))
        )
        build_index = partial(_index_segments, width, threshold)
        indexed = stack.enter_context(
            map_with_token_stats(hashed, build_index, _INDEX_SCHEMA)
        ).rows
        match_dfs = [materialize(_find_exact_matches(indexed, width)).rows]
        probes = indexed.select(*_SEGMENT_KEYS, inline("probes"))
        rank_start, rank_stop = 0, ROUND_GROWTH_FACTOR
        while (
            pending := materialize(_filter_unmatched_probes(probes, match_dfs[-1]))
        ).count:
            pairs = _pairs(indexed, pending.rows, width, range(rank_start, rank_stop))
            matches = frames.map_partitions(
                pairs, partial(_compare_segments, width, threshold), _MATCH_SCHEMA
            )
            earliest = F.min(struct("source", "first", "last")).alias("earliest")
            matches = matches.groupBy(*_SEGMENT_KEYS, "start").agg(earliest)
            match_dfs.append(
                materialize(matches.select(*_SEGMENT_KEYS, "start", "earliest.*")).rows
            )
            probes = pending.rows.where(col("holders") > rank_stop)
            rank_start, rank_stop = rank_stop, rank_stop * ROUND_GROWTH_FACTOR
        span_exprs = "base + first AS first", "base + last AS last"
        return frames.settle(
            reduce(DataFrame.union, match_dfs).selectExpr(
                "doc_id", "source", *span_exprs
            )
        )


def _index_segments(
    width: int, threshold: Fraction, shard: pa.RecordBatch, figures: TokenStats
) -> frames.Columns:
    """Index the segments that share enough tokens for a passage to reach the threshold.

    Each row holds its ``probes`` and the ``passages`` made up entirely of shared tokens. ``turns``
    is the document's rank in each token's posting list: -1 if no later document has the token,
    otherwise 0 for the earliest document. The rest are ranked by hash, which avoids sorting the
    lists. ``sizes`` is the minimum distinct token count of the passages containing each token.
    """
    tokens = RaggedArray.from_arrow(shard["tokens"])
    is_shared = figures["holders"] > 0
    shared_counts = RaggedArray(is_shared, tokens.bounds).sums()
    min_distinct = shard["fewest"].to_numpy()
    segment_mask = (
        shared_counts * threshold.denominator
        >= min_distinct.astype(np.int64) * threshold.numerator
    )
    token_mask = np.repeat(segment_mask, tokens.counts)
    shard, figures = shard.filter(segment_mask), {
        name: values[token_mask] for name, values in figures.items()
    }
    tokens = RaggedArray.from_arrow(shard["tokens"])
    token_rows = tokens.owners
    offsets = tokens.bounds[:-1]
    doc_ids, doc_hashes = (
        shard[name].to_numpy()[token_rows] for name in ("doc_id", "draw")
    )

    posting_counts = figures["holders"]
    first_doc_ids = figures["origin"]
    ranks = np.where(
        doc_ids == first_doc_ids, 0, doc_hashes % np.maximum(posting_counts, 1)
    )
    ranks[(posting_counts == 0) | (doc_ids == figures["latest"])] = -1
    unshared_cumsum = counts_to_offsets(posting_counts == 0)
    starts = concat_ranges(offsets, tokens.counts - width + 1)
    starts = starts[unshared_cumsum[starts] == unshared_cumsum[starts + width]]
    rows = token_rows[starts]
    fingerprints = hash_windows(tokens.values, width)[starts]
    passages = frames.build_struct_lists(
        rows, len(shard), start=starts - offsets[rows], fingerprint=fingerprints
    )
    costs = np.where(first_doc_ids < doc_ids, posting_counts, 0)
    return {
        **{name: shard[name] for name in (*_SEGMENT_KEYS, "tokens")},
        "turns": RaggedArray(ranks, tokens.bounds).to_arrow(),
        "last_turn": np.maximum.reduceat(ranks, offsets),
        "sizes": RaggedArray(
            kernel.min_distinct_per_token(tokens, width), tokens.bounds
        ).to_arrow(),
        "passages": passages,
        "probes": _build_probes(width, threshold, shard, costs, figures["smallest"]),
    }


def _find_exact_matches(indexed: DataFrame, width: int) -> DataFrame:
    passages = indexed.select(*_SEGMENT_KEYS, inline("passages"))
    doc_id_bounds = F.min("doc_id").alias("source"), F.max("doc_id").alias("latest")
    sources = (
        passages.groupBy("fingerprint").agg(*doc_id_bounds).where("source < latest")
    )
    duplicates = spread_join(passages, sources, ["fingerprint"]).where(
        "source < doc_id"
    )
    span_exprs = "start AS first", f"start + {width - 1} AS last"
    return duplicates.selectExpr(*_SEGMENT_KEYS, "start", "source", *span_exprs)


def _build_probes(
    width: int,
    threshold: Fraction,
    shard: pa.RecordBatch,
    costs: np.ndarray,
    smallest: np.ndarray,
) -> list[list[tuple]]:
    """Return each segment's probe tokens, with the ``starts`` of the passages that use them.

    A passage's overlap is limited to tokens that occur in earlier documents. This gives an upper
    bound (``largest``) on the set size of a match, which prunes postings that only quote the same
    text.
    """
    tokens = RaggedArray.from_arrow(shard["tokens"])
    is_open = RaggedArray.from_arrow(shard["open"])
    offsets = tokens.bounds[:-1]
    seen_cumsum = counts_to_offsets(costs > 0)
    starts = RaggedArray(concat_ranges(offsets, is_open.counts), is_open.bounds).where(
        is_open.values
    )
    max_overlap = kernel.count_distinct_per_window(
        np.where(costs > 0, tokens.values, 0), width
    )
    max_overlap -= seen_cumsum[width:] - seen_cumsum[:-width] < width
    max_union = (
        max_overlap * threshold.denominator // threshold.numerator
        if threshold
        else 2 * width
    )
    max_sizes = np.minimum(
        max_union
        + max_overlap
        - kernel.count_distinct_per_window(tokens.values, width),
        width,
    )
    min_sizes = np.minimum.reduceat(np.where(costs > 0, smallest, width), offsets)[
        starts.owners
    ]
    starts = starts.where(
        max_sizes[starts.values] >= np.maximum(min_sizes, max_overlap[starts.values])
    )
    probes: list[list[tuple]] = [[] for _ in range(len(shard))]
    columns = [
        RaggedArray(values, tokens.bounds)
        for values in (tokens.values, costs, smallest, max_sizes)
    ]
    for row in np.flatnonzero(starts.counts):
        row_tokens, row_costs, sizes, size_limits = (column[row] for column in columns)
        row_probes = kernel.generate_prefix_probes(
            row_tokens, starts[row] - offsets[row], row_costs, sizes, width, threshold
        )
        get_size_limit = size_limits.tolist().__getitem__
        probes[row] = [
            (int(row_tokens[pos]), int(row_costs[pos]), list(group), size_limit)
            for pos, passage_starts in row_probes
            for size_limit, group in groupby(
                sorted(passage_starts, key=get_size_limit), get_size_limit
            )
        ]
    return probes


def _filter_unmatched_probes(probes: DataFrame, matches: DataFrame) -> DataFrame:
    matched = matches.groupBy(*_SEGMENT_KEYS).agg(
        collect_list("start").alias("matched")
    )
    unmatched_starts = coalesce(array_except("starts", "matched"), "starts")
    probes = probes.join(matched, _SEGMENT_KEYS, "left").withColumn(
        "starts", unmatched_starts
    )
    return probes.where("size(starts) > 0").drop("matched")


def _pairs(
    indexed: DataFrame, probes: DataFrame, width: int, turns: range
) -> DataFrame:
    """Join probes to the postings of earlier documents whose rank is in ``turns``.

    Each pair's ``tokens`` are sliced to cover only its own passages, from the minimum of ``starts``.
    """
    sources = indexed.where(col("last_turn") >= turns.start)
    postings = sources.select("*", posexplode("turns").alias("at", "turn"))
    postings = postings.where(
        col("turn").between(turns.start, turns.stop - 1)
    ).selectExpr(
        "doc_id AS source",
        "base AS source_base",
        "tokens[at] AS token",
        "sizes[at] AS size",
    )
    candidates = spread_join(probes, postings, ["token"]).where(
        "source < doc_id AND size <= largest"
    )
    starts = array_distinct(flatten(collect_set("starts"))).alias("starts")
    pairs = candidates.groupBy(*_SEGMENT_KEYS, "source", "source_base").agg(starts)
    query_tokens = indexed.where("size(probes) > 0").select(*_SEGMENT_KEYS, "tokens")
    pairs = spread_join(pairs, query_tokens.hint("merge"), _SEGMENT_KEYS)
    min_start = array_min("starts")
    max_start = array_max("starts")
    pairs = pairs.withColumn(
        "tokens", F.slice("tokens", min_start + 1, max_start - min_start + width)
    )
    source_tokens = sources.select(*_SEGMENT_KEYS, "tokens").toDF(
        "source", "source_base", "theirs"
    )
    return spread_join(pairs, source_tokens.hint("merge"), ["source", "source_base"])


def _compare_segments(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    for batch in batches:
        columns = [
            RaggedArray.from_arrow(batch[name])
            for name in ("tokens", "starts", "theirs")
        ]
        cell_offsets = counts_to_offsets(
            columns[1].counts * (columns[0].counts + columns[2].counts)
        )[:-1]
        for begin, end in pairwise(
            [
                *np.flatnonzero(flag_group_starts(cell_offsets // _CELLS_PER_BATCH)),
                len(batch),
            ]
        ):
            query_tokens, starts, source_tokens = (
                column.take(np.arange(begin, end)) for column in columns
            )
            min_starts = np.minimum.reduceat(starts.values, starts.bounds[:-1])
            starts = RaggedArray(
                starts.values - min_starts[starts.owners], starts.bounds
            )
            rows, *matches = kernel.find_pairwise_matches(
                query_tokens, starts, source_tokens, width, threshold
            )
            yield {
                **{
                    name: batch[name].to_numpy()[begin + rows]
                    for name in (*_SEGMENT_KEYS, "source")
                },
                **dict(zip(("start", "first", "last"), matches + min_starts[rows])),
            }
