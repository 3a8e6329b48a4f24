"""Count tokens per text on the map side, using a two-tier cache.

The first tier is a broadcast hash table with the token counts of the corpus's most frequent
pre-tokens. Misses are encoded through a per-worker cache. The table is built from one fixed-size
summary per task, so no shuffle is keyed by pre-token or grows with the number of pre-tokens. The
table affects only performance, never the counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from quayside.llm import frames
from quayside.llm.kernels.arrays import RaggedArray, SlotTable
from quayside.llm.kernels.encoder import (
    validate_tokenizer_definition,
    pre_tokenize,
    worker_encoder,
)
from quayside.llm.kernels.text import TextBatch
from quayside.sources.storage import Storage

_SUMMARY_SCHEMA = "pieces array<binary>, counts array<long>"
_FAN_IN = 64


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file from a URI, a path, or a name in ``$TOKENIZER_DIR``."""
    if "://" in path:
        definition = Storage(spark).read_text(path)
    else:
        base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        definition = Path(base_dir, path).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    return spark.sparkContext.broadcast(definition)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, table_entries: int = 100_000
) -> DataFrame:
    """Add each text's UTF-8 size ``n_bytes`` and token count ``n_tokens``; both are 0 for nulls.

    ``tokenizer_path`` points to a byte-level BPE tokenizer. No special tokens are added, and one
    that appears literally in a text counts as one token. The broadcast table holds at most
    ``table_entries`` pre-tokens, at up to 48 bytes each. Every row is counted in full, regardless
    of its id, and the added columns replace existing columns of the same name.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    broadcast_cache = spark.sparkContext.broadcast(
        _build_token_count_cache(docs, definition, table_entries)
    )

    def count_block_tokens(column: pa.Array) -> frames.Columns:
        texts = TextBatch.of(column)
        pre_tokens = pre_tokenize(texts)
        keys = pre_tokens.hashes().values
        token_counts, is_cached = broadcast_cache.value.get(keys)
        miss_indices = np.flatnonzero(~is_cached)
        token_counts[miss_indices] = worker_encoder(definition.value).lengths(
            pre_tokens, keys, miss_indices
        )
        return {
            "n_bytes": texts.sizes,
            "n_tokens": RaggedArray(token_counts, pre_tokens.bounds).sums(),
        }

    count_udf = frames.make_block_udf(
        spark, count_block_tokens, "n_bytes long, n_tokens long"
    )
    return frames.with_struct_fields(docs, count_udf(frames.text_or_empty()))


def _build_token_count_cache(
    docs: DataFrame, definition: Broadcast[str], max_entries: int
) -> SlotTable:
    """Summarize each partition, tree-reduce the summaries, and encode the top pre-tokens."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.Columns]:
        return _summarize_frequent_pieces(
            (
                _count_repeated_pre_tokens(block["text"])
                for block in frames.iter_blocks(batches)
            ),
            max_entries,
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        partial_counts = (
            {name: batch[name].flatten() for name in ("pieces", "counts")}
            for batch in batches
        )
        return _summarize_frequent_pieces(map(pa.table, partial_counts), max_entries)

    def encode_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.Columns]:
        for summary in merge_summaries(batches):
            texts = TextBatch.of(summary["pieces"].flatten())
            pre_tokens = texts.slices(texts.bounds[:-1], texts.bounds[1:])
            keys = pre_tokens.hashes().values
            token_counts = worker_encoder(definition.value).lengths(
                pre_tokens, keys, np.arange(len(keys))
            )
            yield {"key": keys, "length": token_counts}

    texts_df = docs.select(frames.text_or_empty().alias("text"))
    summaries = frames.map_partitions(texts_df, summarize_partition, _SUMMARY_SCHEMA)
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    while num_partitions > 1:
        summaries = frames.map_partitions(
            summaries.repartition(num_partitions), merge_summaries, _SUMMARY_SCHEMA
        )
        num_partitions //= _FAN_IN
    cache_entries = frames.map_partitions(
        summaries.repartition(1), encode_top_pre_tokens, "key long, length int"
    )
    cache_entries = cache_entries.toArrow()
    return SlotTable.of(
        cache_entries["key"].to_numpy()[::-1], cache_entries["length"].to_numpy()[::-1]
    )


def _count_repeated_pre_tokens(column: pa.Array) -> pa.Table:
    """Count the short pre-tokens that occur more than once in a block of texts."""
    pre_tokens = pre_tokenize(TextBatch.of(column))
    offsets = np.append(pre_tokens.starts, len(pre_tokens.data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(pre_tokens.data)]
    pre_token_array = pa.Array.from_buffers(
        pa.binary(), len(pre_tokens.starts), buffers
    )
    unique_pre_tokens, counts = pre_token_array.value_counts().flatten()
    is_cacheable = (counts.to_numpy() > 1) & (
        TextBatch.of(unique_pre_tokens).sizes <= 32
    )
    return pa.table({"pieces": unique_pre_tokens, "counts": counts}).filter(
        is_cacheable
    )


def _summarize_frequent_pieces(
    partial_counts: Iterable[pa.Table], max_entries: int
) -> Iterator[frames.Columns]:
    """Yield one row of the top pre-tokens by descending count, or nothing if given no tables."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("pieces", use_threads=False)
        totals = grouped.aggregate([("counts", "sum")]).rename_columns(
            ["pieces", "counts"]
        )
        return totals.sort_by([("counts", "descending")]).slice(0, max_entries)

    buffered_tables: list[pa.Table] = []
    for table in partial_counts:
        buffered_tables.append(table)
        if sum(map(len, buffered_tables)) > 4 * max_entries:
            buffered_tables = [merge_top_k(buffered_tables)]
    if buffered_tables:
        top_k = merge_top_k(buffered_tables)
        yield {
            name: pa.ListArray.from_arrays(
                [0, len(top_k)], top_k[name].combine_chunks()
            )
            for name in top_k.column_names
        }
