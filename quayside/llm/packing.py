"""Pack documents into training sequences in order, using minimum-cost split points.

Documents are range-partitioned into shards by id. Within a shard, dynamic programming chooses the
splits that minimise padding plus a penalty for each split inside a document. The best previous
split is a sliding-window minimum, so a monotonic queue makes the search run in linear time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm import frames
from quayside.llm.kernels.arrays import RaggedArray, concat_ranges
from quayside.llm.kernels.encoder import worker_encoder
from quayside.llm.kernels.text import TextBatch
from quayside.llm.token_counts import broadcast_tokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_SENTENCE_TERMINATORS = (".", "!", "?", '."', '!"', '?"', ".)")
_HARD_TERMINATORS = ("\n", "。", "！", "？")

# These limits cap the keys sampled to estimate shard boundaries at 40 MB.
_MAX_SHARDS = 1 << 17
_SAMPLES_PER_SHARD = 8

# Per-row overhead, so that empty texts also count toward shard size.
_ROW_BYTES = 8


@dataclass(frozen=True)
class SplitCosts:
    """Penalties for splitting a document, in padding tokens. Splits between documents are free.

    A sentence longer than ``inside_sentence`` tokens may be split every ``stride`` tokens.
    """

    between_sentences: int = 16
    inside_sentence: int = 48
    stride: int = 8


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    capacity: int = 2048,
    costs: SplitCosts = SplitCosts(),
    shard_bytes: int = 1 << 21,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``, and ``doc_tokens`` counts
    both. Null or empty text encodes to ``end_id`` alone. A piece covers ``length`` tokens from
    ``start``, stores them in ``ids`` as little-endian 32-bit integers, and is placed at ``offset``
    in sequence ``sequence_id``.

    Sequence order follows ``doc_id`` order. Every row is packed: null ids come first, and duplicate
    ids are ordered by text hash. Sequence ids are not contiguous. They depend only on the input
    rows, so task retries produce the same result. Long texts span as many sequences as needed, and
    other columns are ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    docs = docs.select(col("doc_id").cast("long"), frames.text_or_empty().alias("text"))
    docs = docs.withColumn("digest", xxhash64("text"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        for shard, shard_batches in groupby(
            _rebatch_by_shard(batches, 2 * shard_bytes), lambda batch: batch["shard"][0]
        ):
            first_sequence_id = shard.as_py() << 32
            for batch in shard_batches:
                tokens = _encode(batch, definition.value, end_id)
                sentence_starts = _find_sentence_starts(tokens.values, definition.value)
                splits = find_optimal_splits(
                    *find_split_candidates(
                        tokens.bounds, sentence_starts, capacity, costs
                    ),
                    capacity,
                )
                yield _build_pieces(batch["doc_id"], tokens, splits, first_sequence_id)
                first_sequence_id += len(splits) - 1

    sharded = docs.withColumn("shard", _assign_shard(docs, shard_bytes)).repartition(
        "shard"
    )
    ordered = sharded.sortWithinPartitions("shard", "doc_id", "digest")
    return frames.map_partitions(ordered, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate document pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. Each sequence is
    padded to ``capacity``, unless its length is already a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        concatenated, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


def find_split_candidates(
    doc_bounds: np.ndarray,
    sentence_starts: np.ndarray,
    capacity: int,
    costs: SplitCosts,
) -> tuple[list[int], list[int]]:
    """Return the allowed split positions in ascending order, and the penalty for each."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_starts] = costs.between_sentences
    penalties[doc_bounds] = 0
    bounds = np.flatnonzero(penalties >= 0)
    lengths = np.diff(bounds)
    stride = min(costs.stride, capacity)
    split_counts = np.where(
        lengths > min(costs.inside_sentence, capacity), (lengths - 1) // stride, 0
    )
    penalties[
        np.repeat(bounds[:-1], split_counts) + stride * concat_ranges(1, split_counts)
    ] = costs.inside_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def find_optimal_splits(
    positions: list[int], penalties: list[int], capacity: int
) -> np.ndarray:
    """Return the splits that minimise padding plus penalties, including both endpoints.

    Total padding is ``capacity`` per sequence minus the fixed token count, so each sequence simply
    costs ``capacity``. Ties go to the later split, which fills earlier sequences first.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    min_queue = deque([0])
    for i in range(1, len(positions)):
        window_start = positions[i] - capacity
        while positions[min_queue[0]] < window_start:
            min_queue.popleft()
        predecessors[i] = best = min_queue[0]
        costs[i] = cost = costs[best] + capacity + penalties[i]
        while costs[min_queue[-1]] >= cost:
            min_queue.pop()
        min_queue.append(i)
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return np.array([positions[i] for i in reversed(split_indices)])


def _assign_shard(docs: DataFrame, shard_bytes: int) -> Column:
    """Assign shard ids to ranges of (``doc_id``, ``digest``) with about ``shard_bytes`` of text.

    The digest allows rows with duplicate or null ids to be split across shards.
    """
    sort_id = coalesce("doc_id", lit(-(1 << 63))).alias("place")
    row_sizes = docs.select(
        sort_id, "digest", (octet_length("text") + _ROW_BYTES).alias("size")
    )
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(
        _estimate_shard_bounds(row_sizes, shard_bytes)
    )

    @arrow_udf("long")
    def find_shard(sort_ids: pa.Array, digests: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_bounds.value, _build_sort_keys(sort_ids, digests))
        )

    return find_shard(sort_id, "digest")


def _estimate_shard_bounds(row_sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """Estimate each shard's last key from a hash-based sample weighted by row ``size``."""
    with frames.settle(row_sizes, total=zeroifnull(F.sum("size"))) as staged:
        total_bytes = staged.figures["total"]
        num_samples = _SAMPLES_PER_SHARD * min(
            total_bytes // shard_bytes + 1, _MAX_SHARDS
        )
        bytes_per_sample = total_bytes // num_samples + 1
        row_hash = xxhash64("place", "digest")
        sample = staged.rows.where(
            pmod(row_hash, lit(bytes_per_sample)) < col("size")
        ).distinct()
        sample = sample.orderBy(row_hash).limit(2 * num_samples).toArrow()
    sample = sample.sort_by([("place", "ascending"), ("digest", "ascending")])
    # Each sampled row represents ``bytes_per_sample`` bytes. Larger rows are always sampled, so
    # they count at their actual size.
    cumulative_bytes = np.cumsum(
        np.maximum(sample["size"].to_numpy().astype(np.int64), bytes_per_sample)
    )
    is_shard_end = (
        np.diff(cumulative_bytes // (_SAMPLES_PER_SHARD * bytes_per_sample), prepend=0)
        > 0
    )
    return _build_sort_keys(sample["place"], sample["digest"])[is_shard_end]


def _build_sort_keys(sort_ids: pa.Array, digests: pa.Array) -> np.ndarray:
    return np.rec.fromarrays([sort_ids.to_numpy(), digests.to_numpy()])


def _rebatch_by_shard(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into single-shard batches that exceed ``max_bytes`` by at most one row."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        batch_id, current_shard, batch_bytes = 0, None, 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_pylist()
            starts = []
            for row, (shard, size) in enumerate(zip(batch["shard"].to_pylist(), sizes)):
                if shard != current_shard or batch_bytes >= max_bytes:
                    starts.append(row)
                    current_shard, batch_bytes = shard, 0
                batch_bytes += size + _ROW_BYTES
            for i, (start, end) in enumerate(pairwise([0, *starts, len(batch)])):
                if end > start:
                    yield batch_id + i, batch.slice(start, end - start)
            batch_id += len(starts)

    for _, parts in groupby(iter_slices(), lambda part: part[0]):
        yield pa.concat_batches([rows for _, rows in parts])


def _encode(batch: pa.RecordBatch, definition: str, end_id: int) -> RaggedArray:
    encoder = worker_encoder(definition)
    parts = [
        encoder.encode(TextBatch.of(block["text"])).to_arrow()
        for block in frames.iter_blocks([batch])
    ]
    tokens = RaggedArray.from_arrow(pa.concat_arrays(parts))
    terminated_ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
    return RaggedArray(terminated_ids, tokens.bounds + np.arange(len(tokens.bounds)))


def _find_sentence_starts(token_ids: np.ndarray, definition: str) -> np.ndarray:
    """Return positions after a hard terminator, or between a sentence terminator and whitespace."""
    is_terminator, is_hard_terminator, has_leading_space = _classify_tokens(definition)
    ends = np.flatnonzero(is_terminator[token_ids[:-1]])
    return (
        ends[
            is_hard_terminator[token_ids[ends]] | has_leading_space[token_ids[ends + 1]]
        ]
        + 1
    )


@lru_cache(maxsize=1)
def _classify_tokens(definition: str) -> np.ndarray:
    tokenizer = worker_encoder(definition).tokenizer
    decoded_tokens = (
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    )
    token_flags = [
        (
            text.endswith(_SENTENCE_TERMINATORS + _HARD_TERMINATORS),
            text.endswith(_HARD_TERMINATORS),
            text[:1].isspace(),
        )
        for text in decoded_tokens
    ]
    return np.ascontiguousarray(np.array(token_flags).T)


def _build_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, splits: np.ndarray, first_sequence_id: int
) -> frames.Columns:
    piece_bounds = np.union1d(splits, tokens.bounds)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - tokens.bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": tokens.counts[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
        "ids": [
            piece.tobytes()
            for piece in RaggedArray(tokens.values.astype("<u4"), piece_bounds)
        ],
    }
