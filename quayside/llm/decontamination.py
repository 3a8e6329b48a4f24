"""Find and remove passages of benchmark items in training documents.

The items are indexed in a generalised suffix automaton, which is broadcast. Each document's words
are streamed through it, tracking the longest run of words that also occurs in an item. A benchmark
that is too large for one automaton is sharded, and the corpus is scanned once per shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    md5,
    octet_length,
    pmod,
    when,
)

from quayside.llm import frames
from quayside.llm.kernels.arrays import RaggedArray, as_signed, find_true_runs
from quayside.llm.kernels.suffix_automaton import ROOT, SuffixAutomaton
from quayside.llm.kernels.text import ALPHANUMERIC, TextBatch
from quayside.operators.joins import lookup_join

_SPANS_TYPE = (
    "array<struct<first: long, stop: long, longest: long, item_ids: array<string>>>"
)
_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"
_ITEM_BUCKETS = 1 << 14
_VOCABULARY_BITS = 22


class Span(NamedTuple):
    """The word range ``[first, stop)``, with the length of the longest match that ends in it."""

    first: int
    stop: int
    longest: int
    item_ids: Iterable[str]


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    max_coverage: float = 0.05,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A word matches if it is part of an item's n-gram of ``window`` words, or a whole shorter item.

    Adds ``n_words``, ``n_hit``, the sorted ``item_ids``, the ``spans`` of matched words,
    ``contaminated`` (the fraction of matched words is at least ``max_coverage``) and ``clean_text``
    (the text with the spans removed, or null if the document is contaminated).

    Every row is scanned in full regardless of its id, and existing columns of the same name are
    overwritten. Null or empty text has no words and is left unchanged. An empty benchmark, or an
    item without words, matches nothing. Items with a null id still match but are not listed, and
    duplicate ids are listed once. Each automaton indexes about ``shard_bytes`` of item text and
    uses about 100 times as much memory.
    """
    *earlier_shards, last_shard = _shard_items(items, shard_bytes)
    empty_spans = array().cast(_SPANS_TYPE)
    temp_prefix = frames.make_temp_column_name(docs)
    join_key = f"{temp_prefix}key"
    spans_col = f"{temp_prefix}spans"
    if earlier_shards:
        keyed_docs = docs.withColumn(join_key, md5(frames.text_or_empty()))
        shard_spans = (
            keyed_docs.select(
                join_key,
                explode(_scan(shard, window, empty_spans)["spans"]).alias("span"),
            )
            for shard in earlier_shards
        )
        prior_spans = reduce(DataFrame.union, shard_spans).groupBy(join_key)
        prior_spans = frames.settle(
            prior_spans.agg(collect_set("span").alias(spans_col))
        )
        docs = lookup_join(keyed_docs, prior_spans, [join_key], "left")
    scanned_docs = frames.with_struct_fields(
        docs,
        _scan(last_shard, window, col(spans_col) if earlier_shards else empty_spans),
    )

    threshold = Fraction(str(max_coverage))
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    clean_text = when(~is_contaminated, coalesce("clean_text", "text"))
    result_columns = {"contaminated": is_contaminated, "clean_text": clean_text}
    return scanned_docs.withColumns(result_columns).drop(join_key, spans_col)


class ItemIndex:
    """A suffix automaton over benchmark items that marks the states where a window ends."""

    def __init__(
        self, item_ids: list[str | None], words: RaggedArray, window: int
    ) -> None:
        items = [
            (item_id, row.tolist()) for item_id, row in zip(item_ids, words) if len(row)
        ]
        self._shortest = min([window, *(len(tokens) for _, tokens in items)])
        self._vocabulary = np.zeros(1 << _VOCABULARY_BITS, bool)
        self._vocabulary[_vocabulary_slots(words.values)] = True
        self._automaton = automaton = SuffixAutomaton(tokens for _, tokens in items)
        suffix_links = automaton.links
        states = automaton.shortest_first()

        window_states = list(range(len(suffix_links)))
        for state in states:
            if automaton.lengths[suffix_links[state]] >= window:
                window_states[state] = window_states[suffix_links[state]]

        self._windows: dict[int, dict[int, set[str]]] = defaultdict(dict)
        for item_id, tokens in items:
            width = min(window, len(tokens))
            for _, state, _ in automaton.scan(tokens, width):
                self._windows[window_states[state]].setdefault(width, set()).update(
                    {item_id} - {None}
                )

        self._nearest_mark = [ROOT] * len(suffix_links)
        for state in states:
            is_marked = state in self._windows
            self._nearest_mark[state] = (
                state if is_marked else self._nearest_mark[suffix_links[state]]
            )

    def occurrences(self, words: RaggedArray) -> Iterator[tuple[int, Span]]:
        """Yield the row index and span of every matching window.

        An out-of-vocabulary word would reset the automaton, so only runs of in-vocabulary words
        that are long enough to contain a window are scanned.
        """
        starts, ends = find_true_runs(
            self._vocabulary[_vocabulary_slots(words.values)], words.bounds
        )
        is_long_enough = ends - starts >= self._shortest
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        runs = np.column_stack([rows, starts, ends, starts - words.bounds[rows]])
        for row, start, end, offset in runs.tolist():
            tokens = words.values[start:end].tolist()
            for match_end, state, match_length in self._automaton.scan(
                tokens, self._shortest
            ):
                while state := self._nearest_mark[state]:
                    for width, item_ids in self._windows[state].items():
                        if width <= match_length:
                            yield row, Span(
                                offset + match_end - width,
                                offset + match_end,
                                match_length,
                                item_ids,
                            )
                    state = self._automaton.links[state]


def _vocabulary_slots(hashes: np.ndarray) -> np.ndarray:
    return as_signed(hashes >> np.uint64(64 - _VOCABULARY_BITS))


def _shard_items(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the items into ranges of hash buckets whose measured size is within the limit."""
    items = items.select(
        col("item_id").cast("string"), frames.text_or_empty().alias("text")
    )
    items = items.distinct().withColumn(
        "bucket", pmod(F.hash("item_id", "text"), _ITEM_BUCKETS)
    )
    bucket_sizes = items.groupBy("bucket").agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    starts, current_bytes = [0], 0
    for bucket, size in sorted(bucket_sizes.collect()):
        if current_bytes and current_bytes + size > shard_bytes:
            starts.append(bucket)
            current_bytes = 0
        current_bytes += size
    ends = [*starts[1:], _ITEM_BUCKETS]
    return [
        items.where(col("bucket").between(start, end - 1))
        for start, end in zip(starts, ends)
    ]


def _scan(shard: DataFrame, window: int, prior_spans: Column) -> Column:
    """Scan the text with one shard's automaton and merge the matches with ``prior_spans``."""
    spark, items = shard.sparkSession, shard.toArrow()
    item_words = (
        TextBatch.of(items["text"].combine_chunks()).lower().runs(ALPHANUMERIC).hashes()
    )
    index = ItemIndex(items["item_id"].to_pylist(), item_words, window)
    broadcast_index = spark.sparkContext.broadcast(index)

    def scan_block(column: pa.Array, existing_spans: pa.Array) -> frames.Columns:
        texts = TextBatch.of(column)
        words = texts.lower().runs(ALPHANUMERIC)
        spans_by_row = [
            [Span(**span) for span in spans or ()]
            for spans in existing_spans.to_pylist()
        ]
        for row, span in broadcast_index.value.occurrences(words.hashes()):
            spans_by_row[row].append(span)
        spans_by_row = [_merge_spans(spans) for spans in spans_by_row]
        return {
            "n_words": words.counts,
            "n_hit": [
                sum(span.stop - span.first for span in spans) for spans in spans_by_row
            ],
            "item_ids": [
                sorted({item_id for s in spans for item_id in s.item_ids})
                for spans in spans_by_row
            ],
            "spans": spans_by_row,
            "clean_text": texts.without(words, spans_by_row),
        }

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    scan_udf = frames.make_block_udf(
        spark, scan_block, _FINDINGS_SCHEMA
    ).asNondeterministic()
    return scan_udf(frames.text_or_empty(), prior_spans)


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.first):
        if merged and span.first <= merged[-1].stop:
            first, stop, longest, item_ids = merged[-1]
            item_ids.update(span.item_ids)
            merged[-1] = Span(
                first, max(stop, span.stop), max(longest, span.longest), item_ids
            )
        else:
            merged.append(span._replace(item_ids=set(span.item_ids)))
    return [span._replace(item_ids=sorted(span.item_ids)) for span in merged]
