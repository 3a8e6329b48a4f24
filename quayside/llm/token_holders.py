"""Compute document frequency and related statistics for each token in a set of text chunks.

Chunks are hash-partitioned into shards. Each shard pre-aggregates its tokens, the partial results
are merged by token bucket, and the totals for tokens found in multiple documents are sent back to
the shards. Tokens are shuffled in arrays, and even a frequent token only once per shard, so all
groups are about the same size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, pmod, xxhash64

from quayside.llm import frames
from quayside.llm.kernels.arrays import RaggedArray, flag_group_starts
from quayside.sources.scratch import Staged

SHARD_BYTES = 1 << 22

TokenStats = dict[str, np.ndarray]

_STAT_REDUCERS = {
    "holders": np.add,
    "origin": np.minimum,
    "latest": np.maximum,
    "smallest": np.minimum,
}
_STAT_COLUMNS = ("token", *_STAT_REDUCERS)
_PACKED_STATS_SCHEMA = "shard long, " + ", ".join(
    f"{name} array<long>" for name in _STAT_COLUMNS
)


def map_with_token_stats(
    chunks: Staged,
    compute: Callable[[pa.RecordBatch, TokenStats], frames.Columns],
    schema: str,
) -> Staged:
    """Apply ``compute`` to each shard of chunks and the statistics of its flattened ``tokens``.

    The statistics describe the documents containing a token: their count (``holders``), minimum id
    (``origin``), maximum id (``latest``) and minimum ``fewest`` value (``smallest``). All are zero
    for a token that occurs in only one document.
    """
    shuffle_partitions = int(
        chunks.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_groups = max(ceil(chunks.size / SHARD_BYTES), shuffle_partitions)
    sharded_df = chunks.rows.withColumn(
        "shard", pmod(xxhash64("doc_id", "base"), lit(num_groups))
    )
    tokens_df = sharded_df.select("shard", "doc_id", "fewest", "tokens")
    partial_stats = frames.map_groups(
        [tokens_df],
        "shard",
        partial(_compute_partial_stats, num_groups),
        f"bucket long, {_PACKED_STATS_SCHEMA}",
    )
    with frames.settle(
        frames.map_groups(
            [partial_stats], "bucket", _merge_partial_stats, _PACKED_STATS_SCHEMA
        )
    ) as totals:
        process_shard = partial(_apply_with_stats, compute)
        return frames.settle(
            frames.map_groups([sharded_df, totals.rows], "shard", process_shard, schema)
        )


def _compute_partial_stats(groups: int, shard: pa.RecordBatch) -> frames.Columns:
    """Aggregate a shard's token statistics into one packed row per bucket.

    Tokens are hashes, so equal-width ranges give evenly sized buckets.
    """
    tokens = RaggedArray.from_arrow(shard["tokens"])
    doc_ids, sizes = (
        np.repeat(shard[name].to_numpy(), tokens.counts)
        for name in ("doc_id", "fewest")
    )
    stats, _ = _merge_token_stats(
        dict(
            zip(
                _STAT_COLUMNS,
                (tokens.values, np.ones_like(doc_ids), doc_ids, doc_ids, sizes),
            )
        )
    )
    buckets = (stats["token"] >> 32) * groups >> 32
    bucket_starts = np.flatnonzero(flag_group_starts(buckets))
    bounds = np.append(bucket_starts, len(buckets))
    return {
        "bucket": buckets[bucket_starts],
        "shard": np.full(len(bucket_starts), shard["shard"][0].as_py()),
        **{
            name: RaggedArray(values, bounds).to_arrow()
            for name, values in stats.items()
        },
    }


def _merge_partial_stats(packs: pa.RecordBatch) -> frames.Columns:
    """Merge a bucket's partial statistics and return totals for each shard's multi-document tokens."""
    totals, inverse_indices = _merge_token_stats(_unpack_stats(packs))
    indices_by_shard = RaggedArray(
        inverse_indices, RaggedArray.from_arrow(packs["token"]).bounds
    )
    shared_indices = indices_by_shard.where(
        (totals["origin"] < totals["latest"])[inverse_indices]
    )
    nonempty_rows = np.flatnonzero(shared_indices.counts)
    bounds = np.append(shared_indices.bounds[nonempty_rows], len(shared_indices.values))
    return {
        "shard": packs["shard"].to_numpy()[nonempty_rows],
        **{
            name: RaggedArray(totals[name][shared_indices.values], bounds).to_arrow()
            for name in _STAT_COLUMNS
        },
    }


def _apply_with_stats(
    compute: Callable[[pa.RecordBatch, TokenStats], frames.Columns],
    shard: pa.RecordBatch,
    packs: pa.RecordBatch,
) -> frames.Columns:
    totals = _unpack_stats(packs)
    shared_tokens = packs["token"].flatten()
    indices = (
        pc.index_in(shard["tokens"].flatten(), shared_tokens)
        .fill_null(len(shared_tokens))
        .to_numpy()
    )
    return compute(
        shard, {name: np.append(totals[name], 0)[indices] for name in _STAT_REDUCERS}
    )


def _unpack_stats(packs: pa.RecordBatch) -> TokenStats:
    return {name: RaggedArray.from_arrow(packs[name]).values for name in _STAT_COLUMNS}


def _merge_token_stats(stats: TokenStats) -> tuple[TokenStats, np.ndarray]:
    """Aggregate by token, returning totals in ascending token order and each entry's index in them."""
    sort_order = np.argsort(stats["token"])
    is_group_start = flag_group_starts(stats["token"][sort_order])
    inverse_indices = np.empty(len(sort_order), np.int64)
    inverse_indices[sort_order] = np.cumsum(is_group_start) - 1
    first_indices = sort_order[is_group_start]
    duplicate_indices = sort_order[~is_group_start]
    totals = {name: values[first_indices] for name, values in stats.items()}
    for name, reducer in _STAT_REDUCERS.items():
        reducer.at(
            totals[name],
            inverse_indices[duplicate_indices],
            stats[name][duplicate_indices],
        )
    return totals, inverse_indices
