"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, a text's passages are grouped into compact windows that
   share a min-hash of their word shingles (``kernels.compact_windows``).
2. Each window is joined to the first window in the corpus with the same min-hash, so a passage
   shared by n documents produces n collisions rather than n * n.
3. An interval join across the hash functions finds the passages for which enough collisions point
   to the same position in an earlier document.
4. Those candidates are verified by their exact Jaccard similarity.

The first window of a min-hash may belong to a fragment or another variant of a passage, masking
the true source. A passage is therefore marked as high-collision if enough of its min-hashes occur
in other documents. If still unverified, it is searched for among all earlier high-collision
passages (``passage_search``). Documents are processed in chunks to bound the size of each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, inline, lit, struct

from quayside.llm import frames
from quayside.llm.kernels import compact_windows as kernel
from quayside.llm.kernels.arrays import (
    RaggedArray,
    counts_to_offsets,
    flag_group_starts,
    mix64,
    concat_ranges,
    find_true_runs,
)
from quayside.llm.kernels.text import ALPHANUMERIC, TextSlices, TextBatch
from quayside.llm.passage_search import find_earlier_matches
from quayside.operators.joins import lookup_join, spread_join
from quayside.sources.scratch import Staged

# Number of consecutive passage start positions per chunk.
CHUNK_SIZE = 256

# Match state of a high-collision passage: unmatched, near duplicate, or exact duplicate.
_OPEN, _SIMILAR, _EQUAL = 1, 2, 3

_SPAN_TYPE = "struct<first: int, stop: int, source: long>"
_RUN_TYPE = "struct<first: int, stop: int, state: int>"
_VERIFICATION_SCHEMA = (
    f"doc_id long, spans array<{_SPAN_TYPE}>, verified array<{_RUN_TYPE}>"
)
_SEGMENT_SCHEMA = (
    "doc_id long, base int, tokens array<long>, open array<boolean>, fewest int"
)
_RESULT_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<first: long, stop: long>>, "
    "source_ids array<long>, clean_text string"
)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Similarity and candidate search settings for passages of ``words`` words.

    Two passages match if their shingle sets have a Jaccard similarity of at least ``threshold``.
    They are compared if ``votes`` of their ``hashes`` min-hashes agree. With the defaults, candidate
    recall is 97 percent at the threshold and 99.6 percent at a similarity of 0.9.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and the votes must be within reach"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for comparisons without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages that duplicate a passage in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans``
    as ``[first, stop)``, the ``source_ids`` they were found in, and ``clean_text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    Duplicates within a document are kept. Null text stays null, and text shorter than a passage is
    unchanged. Null and duplicate ids are handled by ``frames.deduplicate_by_id``.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    docs = frames.deduplicate_by_id(docs)
    with (
        _find_candidates(docs, rule) as candidates,
        _verify_candidates(docs, candidates.rows, rule) as verified,
        _find_high_collision_segments(
            docs, candidates.rows, verified.rows, rule
        ) as segments,
        find_earlier_matches(segments, rule.width, rule.ratio) as matches,
    ):
        stop = col("last") + rule.shingle_words
        fallback_spans = matches.rows.select("doc_id", "first", stop, "source")
        spans = (
            verified.rows.select("doc_id", inline("spans"))
            .union(fallback_spans)
            .groupBy("doc_id")
        )
        span = struct("first", "stop", "source")
        doc_spans = frames.settle(spans.agg(collect_list(span).alias("found")))
    remove_spans_udf = frames.make_block_udf(
        docs.sparkSession, _remove_spans, _RESULT_SCHEMA
    )
    result = frames.with_struct_fields(
        docs.join(doc_spans.rows, "doc_id", "left"), remove_spans_udf("text", "found")
    )
    return result.withColumn("clean_text", coalesce("clean_text", "text")).drop(
        "text", "found"
    )


def _split_words(texts: TextBatch) -> TextSlices:
    return texts.lower().runs(ALPHANUMERIC)


def _hash_shingles(block: pa.RecordBatch, rule: PassageMatchConfig) -> RaggedArray:
    return (
        _split_words(TextBatch.of(block["text"])).hashes().windows(rule.shingle_words)
    )


def _find_candidates(docs: DataFrame, rule: PassageMatchConfig) -> Staged:
    """Find candidate runs of passage starts, ``[first, stop)``, within each document ``chunk``.

    A run with a ``source`` is to be compared with that document at an offset of ``shift`` words.
    A null ``source`` marks a high-collision run, which shares at least ``votes`` min-hashes with
    any other documents.
    """
    schema = "signature long, doc_id long, hash int, centre int, first int, stop int"
    windows = frames.map_partitions(docs, partial(_windows, rule), schema)
    with ExitStack() as stack:
        windows = stack.enter_context(frames.settle(windows)).rows
        earliest = F.min(
            struct(col("doc_id").alias("source"), col("centre").alias("at"))
        )
        sources = windows.groupBy("signature").agg(
            earliest.alias("origin"), F.max("doc_id").alias("latest")
        )
        sources = sources.where("origin.source < latest").select(
            "signature", "origin.*"
        )
        collisions = windows.join(
            stack.enter_context(frames.settle(sources)).rows, "signature"
        )
        collisions = collisions.withColumn("shift", col("at") - col("centre"))
        collision = struct("hash", "first", "stop", "source", "shift")
        chunks = _split_runs_by_chunk(collisions, "chunk", "0").groupBy(
            "doc_id", "chunk"
        )
        chunks = chunks.agg(collect_list(collision).alias("collisions"))
        schema = "doc_id long, chunk int, first int, stop int, source long, shift int"
        return frames.settle(
            frames.map_partitions(
                chunks, partial(_join_collision_intervals, rule), schema
            )
        )


def _windows(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Yield compact windows, each with the start range of the minimum-length passages it covers."""
    for block in frames.iter_blocks(batches):
        shingles = _hash_shingles(block, rule)
        for seed in range(rule.hashes):
            hashes = RaggedArray(mix64(shingles.values, seed), shingles.bounds)
            rows, left, centre, right = kernel.find_compact_windows(hashes, rule.width)
            yield {
                "signature": hashes.values[hashes.bounds[rows] + centre],
                "doc_id": block["doc_id"].to_numpy()[rows],
                "hash": np.full(len(rows), seed, np.int32),
                "centre": centre,
                "first": np.maximum(left, centre - rule.width + 1),
                "stop": np.minimum(centre, right - rule.width + 1) + 1,
            }


def _split_runs_by_chunk(runs: DataFrame, chunk_col: str, shift: str) -> DataFrame:
    """Split runs so each fits in one chunk once shifted, dropping negative shifted positions."""
    chunk_bounds = f"greatest(first + {shift}, 0) div {CHUNK_SIZE}, (stop + {shift} - 1) div {CHUNK_SIZE}"
    chunks = expr(f"explode(cast(sequence({chunk_bounds}) AS array<int>))")
    return (
        runs.where(f"stop + {shift} > 0")
        .withColumn(chunk_col, chunks)
        .withColumn(
            "first", expr(f"greatest(first, {chunk_col} * {CHUNK_SIZE} - {shift})")
        )
        .withColumn(
            "stop", expr(f"least(stop, ({chunk_col} + 1) * {CHUNK_SIZE} - {shift})")
        )
    )


def _join_collision_intervals(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Join collision intervals, offsetting each chunk in a block to a disjoint position range."""
    for block in frames.iter_blocks(batches, "collisions"):
        doc_ids = block["doc_id"].to_numpy()
        chunks = block["chunk"].to_numpy()
        hashes, starts, stops, sources, shifts = frames.flatten_struct_lists(
            block["collisions"]
        ).values()
        chunk_offsets = (np.arange(len(block)) - chunks) * CHUNK_SIZE
        collision_offsets = np.repeat(
            chunk_offsets, block["collisions"].value_lengths().to_numpy()
        )
        edges, covering, votes = kernel.join_intervals(
            hashes,
            starts + collision_offsets,
            stops + collision_offsets,
            sources,
            shifts,
            rule.width,
        )
        rows = edges[:-1] // CHUNK_SIZE
        is_candidate = (votes >= rule.votes) & (sources[covering] != doc_ids[rows])
        high_collision = np.flatnonzero((covering >= 0).sum(axis=0) >= rule.votes)
        for has_source, intervals, source, shift in (
            (
                True,
                np.nonzero(is_candidate)[1],
                sources[covering[is_candidate]],
                shifts[covering[is_candidate]],
            ),
            (
                False,
                high_collision,
                np.zeros_like(high_collision),
                np.zeros_like(high_collision),
            ),
        ):
            order = np.lexsort((intervals, shift, source))
            intervals = intervals[order]
            source = source[order]
            shift = shift[order]
            is_run_start = flag_group_starts(source, shift, rows[intervals]) | (
                np.diff(intervals, prepend=0) > 1
            )
            run_starts = intervals[is_run_start]
            run_stops = intervals[np.roll(is_run_start, -1)] + 1
            run_rows = rows[run_starts]
            yield {
                "doc_id": doc_ids[run_rows],
                "chunk": chunks[run_rows],
                "first": edges[run_starts] - chunk_offsets[run_rows],
                "stop": edges[run_stops] - chunk_offsets[run_rows],
                "source": (
                    source[is_run_start]
                    if has_source
                    else pa.nulls(len(run_rows), pa.int64())
                ),
                "shift": shift[is_run_start],
            }


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, rule: PassageMatchConfig
) -> Staged:
    """Return each chunk's matched ``spans`` and its ``verified`` runs of passage starts."""
    pairs = _split_runs_by_chunk(
        candidates.where("source IS NOT NULL"), "source_chunk", "shift"
    )
    required_chunks = pairs.select("doc_id", "chunk").union(
        pairs.select("source", "source_chunk")
    )
    required_chunks = (
        required_chunks.distinct()
        .groupBy("doc_id")
        .agg(collect_list("chunk").alias("chunks"))
    )
    with frames.settle(required_chunks) as chunk_lookup:
        texts = lookup_join(docs, chunk_lookup, ["doc_id"])
        schema = "doc_id long, chunk int, tokens array<int>"
        chunks = frames.settle(
            frames.map_partitions(texts, partial(_extract_chunk_tokens, rule), schema)
        )
    with chunks:
        source_chunks = chunks.rows.toDF("source", "source_chunk", "theirs")
        start = f"(first + shift) % {CHUNK_SIZE} + 1"
        length = f"stop - first + {rule.width - 1}"
        joined = spread_join(pairs, source_chunks, ["source", "source_chunk"])
        joined = joined.withColumn("theirs", expr(f"slice(theirs, {start}, {length})"))
        run = struct("first", "source", "theirs")
        runs = joined.groupBy("doc_id", "chunk").agg(collect_list(run).alias("runs"))
        comparisons = runs.join(chunks.rows, ["doc_id", "chunk"]).selectExpr(
            "doc_id",
            "chunk",
            "tokens",
            "runs.first AS firsts",
            "runs.source AS sources",
            "transform(runs, run -> size(run.theirs)) AS lengths",
            "flatten(runs.theirs) AS theirs",
        )
        return frames.settle(
            frames.map_partitions(
                comparisons, partial(_compare_runs, rule), _VERIFICATION_SCHEMA
            )
        )


def _extract_chunk_tokens(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Yield the 32-bit shingle hashes of all passages that start in each requested chunk."""
    for block in frames.iter_blocks(batches):
        shingles = _hash_shingles(block, rule)
        chunks = RaggedArray.from_arrow(block["chunks"])
        rows = chunks.owners
        starts = shingles.bounds[rows] + chunks.values * CHUNK_SIZE
        counts = np.clip(
            shingles.bounds[rows + 1] - starts, 0, CHUNK_SIZE + rule.width - 1
        )
        tokens = shingles.values[concat_ranges(starts, counts)].astype(np.uint32)
        yield {
            "doc_id": block["doc_id"].to_numpy()[rows],
            "chunk": chunks.values,
            "tokens": RaggedArray(tokens, counts_to_offsets(counts)).to_arrow(),
        }


def _compare_runs(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Compare all runs in a block at once, using flattened query and source token arrays."""
    for block in frames.iter_blocks(frames.iter_blocks(batches, "tokens"), "theirs"):
        column_names = "tokens", "firsts", "sources", "lengths", "theirs"
        tokens, candidate_starts, *other_columns = (
            RaggedArray.from_arrow(block[name]) for name in column_names
        )
        sources, lengths, source_tokens = (column.values for column in other_columns)
        chunk_offsets = tokens.bounds[:-1] - block["chunk"].to_numpy() * CHUNK_SIZE
        positions = concat_ranges(
            candidate_starts.values + chunk_offsets[candidate_starts.owners], lengths
        )
        query_tokens = tokens.values[positions]
        bounds = counts_to_offsets(lengths)
        token_rows = tokens.owners

        starts = concat_ranges(bounds[:-1], np.maximum(lengths - rule.width + 1, 0))
        is_similar = np.zeros(len(query_tokens), bool)
        is_similar[starts] = kernel.flag_similar_windows(
            query_tokens, source_tokens, rule.width, rule.ratio
        )[starts]
        run_starts, run_stops = find_true_runs(is_similar, bounds)
        first, last = kernel.find_overlap_bounds(
            query_tokens,
            source_tokens,
            run_starts,
            run_stops - run_starts + rule.width - 1,
        )
        rows = token_rows[positions[run_starts]]
        spans = frames.build_struct_lists(
            rows,
            len(block),
            first=positions[first] - chunk_offsets[rows],
            stop=positions[last] - chunk_offsets[rows] + rule.shingle_words,
            source=sources[np.searchsorted(bounds, run_starts, "right") - 1],
        )

        states = np.zeros(len(tokens.values), np.int32)
        states[positions[is_similar]] = _SIMILAR
        states[
            positions[
                starts[
                    kernel.flag_equal_windows(query_tokens, source_tokens, rule.width)[
                        starts
                    ]
                ]
            ]
        ] = _EQUAL
        run_starts, run_stops = find_true_runs(
            states > 0, np.flatnonzero(flag_group_starts(states, token_rows))
        )
        rows = token_rows[run_starts]
        runs = {
            "first": run_starts - chunk_offsets[rows],
            "stop": run_stops - chunk_offsets[rows],
            "state": states[run_starts],
        }
        verified = frames.build_struct_lists(rows, len(block), **runs)
        yield {"doc_id": block["doc_id"], "spans": spans, "verified": verified}


def _find_high_collision_segments(
    docs: DataFrame,
    candidates: DataFrame,
    verified: DataFrame,
    rule: PassageMatchConfig,
) -> Staged:
    """Return segments of high-collision passages, excluding verified exact duplicates."""
    high_collision = candidates.where("source IS NULL").select(
        "doc_id", "first", "stop", lit(_OPEN)
    )
    runs = (
        verified.select("doc_id", inline("verified"))
        .union(high_collision)
        .groupBy("doc_id")
    )
    weight = f"CASE state WHEN {_OPEN} THEN 1 WHEN {_EQUAL} THEN -1 END"
    runs = runs.agg(
        collect_list(struct("first", "stop", "state")).alias("runs"),
        expr(f"sum((stop - first) * {weight})").alias("unequal"),
    )
    with frames.settle(runs.where("unequal > 0").drop("unequal")) as run_lookup:
        texts = lookup_join(docs, run_lookup, ["doc_id"])
        return frames.settle(
            frames.map_partitions(
                texts, partial(_build_segments, rule), _SEGMENT_SCHEMA
            )
        )


def _build_segments(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    for block in frames.iter_blocks(batches):
        shingles = _hash_shingles(block, rule)
        starts, stops, states = frames.flatten_struct_lists(block["runs"]).values()
        flat_starts = starts + np.repeat(
            shingles.bounds[:-1], block["runs"].value_lengths().to_numpy()
        )
        passage_states = np.zeros(len(shingles.values), np.int32)
        np.maximum.at(
            passage_states,
            concat_ranges(flat_starts, stops - starts),
            np.repeat(states, stops - starts),
        )
        positions = concat_ranges(0, shingles.counts)
        is_searchable = (passage_states == _OPEN) | (passage_states == _SIMILAR)
        run_starts, run_stops = find_true_runs(
            is_searchable, np.flatnonzero(positions % CHUNK_SIZE == 0)
        )
        if not len(run_starts):
            continue
        counts = run_stops - run_starts
        lengths = run_stops - run_starts + rule.width - 1
        tokens = RaggedArray(
            shingles.values[concat_ranges(run_starts, lengths)],
            counts_to_offsets(lengths),
        )
        set_sizes = kernel.count_distinct_per_window(tokens.values, rule.width)[
            concat_ranges(tokens.bounds[:-1], counts)
        ]
        yield {
            "doc_id": block["doc_id"].to_numpy()[shingles.owners[run_starts]],
            "base": positions[run_starts],
            "tokens": tokens.to_arrow(),
            "open": RaggedArray(
                passage_states[is_searchable] == _OPEN, counts_to_offsets(counts)
            ).to_arrow(),
            "fewest": np.minimum.reduceat(set_sizes, counts_to_offsets(counts)[:-1]),
        }


def _remove_spans(column: pa.Array, found: pa.ListArray) -> frames.Columns:
    texts = TextBatch.of(column)
    words = _split_words(texts)
    starts, stops, sources = frames.flatten_struct_lists(found).values()
    sources = RaggedArray(
        sources, counts_to_offsets(found.value_lengths().fill_null(0).to_numpy())
    )
    offsets = words.bounds[sources.owners]
    size = len(words.starts) + 1
    coverage_deltas = np.bincount(starts + offsets, None, size) - np.bincount(
        stops + offsets, None, size
    )
    run_starts, run_stops = find_true_runs(
        np.cumsum(coverage_deltas)[:-1] > 0, words.bounds
    )
    rows = np.searchsorted(words.bounds, run_starts, "right") - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    for row, start, stop in zip(
        rows, run_starts - words.bounds[rows], run_stops - words.bounds[rows]
    ):
        spans[row].append((int(start), int(stop)))
    return {
        "n_words": words.counts,
        "n_removed": [
            sum(stop - start for start, stop in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
        "source_ids": [sorted(set(doc_sources.tolist())) for doc_sources in sources],
        "clean_text": texts.without(words, spans),
    }
