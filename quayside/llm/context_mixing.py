"""Score texts in bits per byte under a context-mixing model trained on the corpus.

Training makes a single pass over the texts. Identical events are aggregated, reducing the corpus
to a frequency table of distinct five-byte strings. The rest of training uses only that table:

1. The predictors' bit counts are summed into a fixed-size hash table.
2. The events are sharded and streamed in shuffled order through a mixer that learns online. The
   per-shard mixers are then averaged.

The model is frozen for scoring, so a text's score does not depend on other rows or on how the
rows are partitioned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, least, lit, pmod, sequence

from quayside.llm import frames
from quayside.llm.kernels.arrays import RaggedArray, SlotTable, mix64, concat_ranges
from quayside.llm.kernels.mixer import EventBits, Mixer, extract_events
from quayside.llm.kernels.text import TextBatch
from quayside.sources.scratch import Staged

_PAGE_SCHEMA = "page int, values array<float>"
_PAGE_SIZE = 1 << 14
_EVENTS_PER_BATCH = 4096
_EVENTS_PER_STEP = 256
_EVENTS_PER_SHARD = 250_000
_CACHE_BITS = 21


@dataclass
class MixingModel:
    """Counts of zero and one bits per hash slot, and the mixer that weights them."""

    table: np.ndarray
    mixer: Mixer
    lower_case: bool = False

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return the code length of each text in bits, including the end-of-text marker."""
        events = _extract_events(texts, self.lower_case)
        lengths, is_cached = self._memo.get(events.values)
        uncached_events, inverse = np.unique(
            events.values[~is_cached], return_inverse=True
        )
        new_lengths = np.empty(len(uncached_events), np.float32)
        for chunk in _iter_slices(len(uncached_events), _EVENTS_PER_BATCH):
            new_lengths[chunk] = self.mixer.code_lengths(
                self.table, uncached_events[chunk]
            )
        self._memo.put(uncached_events, new_lengths)
        lengths[~is_cached] = new_lengths[inverse]
        return RaggedArray(lengths, events.bounds).sums(float)

    @cached_property
    def _memo(self) -> SlotTable:
        return SlotTable(_CACHE_BITS, np.float32)


def train(
    docs: DataFrame, *, table_bits: int = 22, lower_case: bool = False
) -> MixingModel:
    """Train a model on every byte of the corpus. The model uses ``8 * 2**table_bits`` bytes.

    With ``lower_case``, ASCII letters are lowercased for both training and scoring. A model trained
    on an empty corpus assigns 8 bits to every byte.
    """
    counts = frames.count_keys(
        docs, lambda texts: _extract_events(texts, lower_case).values
    )
    with frames.settle(counts, total=F.sum("count")) as event_counts:
        table = _count_bits(event_counts.rows, 1 << table_bits)
        mixer = _train_mixer(event_counts, table) if event_counts.count else Mixer()
    return MixingModel(table, mixer, lower_case)


def score(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``bits`` (the code length, including the end-of-text marker) and ``bits_per_byte``.

    For null or empty text, ``bits`` covers only the marker and ``bits_per_byte`` is null. Identical
    texts of any length get identical scores. Existing columns of the same name are overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(replace(model))

    def score_block(column: pa.Array) -> frames.Columns:
        texts = TextBatch.of(column)
        bits = broadcast_model.value.code_lengths(texts)
        bits_per_byte = pa.array(
            bits / np.maximum(texts.sizes, 1), mask=texts.sizes == 0
        )
        return {"bits": bits, "bits_per_byte": bits_per_byte}

    score_udf = frames.make_block_udf(
        spark, score_block, "bits double, bits_per_byte double"
    )
    return frames.with_struct_fields(docs, score_udf(frames.text_or_empty()))


def _extract_events(texts: TextBatch, lower_case: bool) -> RaggedArray:
    return extract_events(texts.lower() if lower_case else texts)


def _count_bits(event_counts: DataFrame, table_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        table = np.zeros((table_size, 2))
        for batch in batches:
            events = batch["key"].to_numpy().astype(np.uint64)
            counts = batch["count"].to_numpy()
            for chunk in _iter_slices(len(events), _EVENTS_PER_BATCH):
                EventBits(events[chunk], table_size).add_to(table, counts[chunk])
        return _split_into_pages(table)

    parallelism = event_counts.sparkSession.sparkContext.defaultParallelism
    pages = frames.map_partitions(
        event_counts.coalesce(parallelism), count_partition, _PAGE_SCHEMA
    )
    return _sum_pages(pages, 2 * table_size).reshape(table_size, 2)


def _train_mixer(event_counts: Staged, table: np.ndarray) -> Mixer:
    """Train on all events, splitting frequent ones into samples of at most the mean weight."""
    mean_count = event_counts.figures["total"] / event_counts.count
    num_shards = math.ceil(event_counts.count / _EVENTS_PER_SHARD)
    broadcast_table = event_counts.rows.sparkSession.sparkContext.broadcast(table)

    def train_shard(shard: pa.Table) -> pa.Table:
        events = shard["key"].to_numpy().astype(np.uint64)
        weights = shard["weight"].to_numpy()
        repeats = np.ceil(weights).astype(np.int64)
        events = np.repeat(events, repeats)
        sample_weights = np.repeat(weights / repeats, repeats)
        order = np.argsort(mix64(events, concat_ranges(0, repeats)))
        mixer = Mixer()
        for chunk in _iter_slices(len(order), _EVENTS_PER_STEP):
            mixer.learn(
                broadcast_table.value,
                events[order[chunk]],
                sample_weights[order[chunk]],
            )
        pages = _split_into_pages(
            np.concatenate([[1], mixer.weights.ravel(), mixer.knots])
        )
        return pa.concat_tables(map(pa.table, pages))

    # Spread frequent events across shards so that each shard is representative of the corpus.
    num_replicas = least(ceil(col("count") / mean_count), lit(num_shards))
    sharded_events = event_counts.rows.select(
        "key",
        (col("count") / mean_count / num_replicas).alias("weight"),
        explode(sequence(lit(1), num_replicas)).alias("step"),
    )
    sharded_events = sharded_events.withColumn(
        "shard", pmod(F.hash("key") + col("step"), lit(num_shards))
    )
    default_mixer = Mixer()
    size = 1 + default_mixer.weights.size + default_mixer.knots.size
    sums = _sum_pages(
        sharded_events.groupBy("shard").applyInArrow(train_shard, _PAGE_SCHEMA), size
    )
    broadcast_table.destroy()
    return Mixer(
        *np.split(sums[1:].astype(float) / sums[0], [default_mixer.weights.size])
    )


def _iter_slices(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def _split_into_pages(values: np.ndarray) -> Iterator[frames.Columns]:
    """Split an array into numbered pages, skipping all-zero pages."""
    for page, chunk in enumerate(_iter_slices(values.size, _PAGE_SIZE)):
        if (page_values := values.reshape(-1)[chunk]).any():
            yield {
                "page": np.array([page], np.int32),
                "values": [page_values.astype(np.float32)],
            }


def _sum_pages(pages: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' ``_split_into_pages`` output and collect it as an array of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        sums: dict[int, np.ndarray] = defaultdict(float)
        for batch in batches:
            for page, values in zip(
                batch["page"].to_pylist(), RaggedArray.from_arrow(batch["values"])
            ):
                sums[page] += values.astype(float)
        for page, values in sums.items():
            yield {"page": [page], "values": [values.astype(np.float32)]}

    total = np.zeros(size, np.float32)
    page_sums = frames.map_partitions(
        pages.repartition("page"), sum_partition, _PAGE_SCHEMA
    )
    for batch in page_sums.toArrow().to_batches():
        for page, values in zip(
            batch["page"].to_pylist(), RaggedArray.from_arrow(batch["values"])
        ):
            total[page * _PAGE_SIZE :][: len(values)] = values
    return total
