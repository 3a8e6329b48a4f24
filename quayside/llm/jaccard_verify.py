"""Verify Jaccard join candidates without materializing every pair in a cluster.

Each set is first compared with its hub, the most central set in the posting lists it probes. Sets
linked to the same hub are already connected, so n near-duplicates of a text cost n comparisons.
Sets in the same connected component of the hub graph are then grouped into bounded-size blocks, and
the remaining candidates are verified per block pair, so no task has to hold an entire cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from quayside.llm import frames
from quayside.llm.components import smallest_reachable
from quayside.llm.kernels.arrays import RaggedArray
from quayside.llm.kernels.partitions import PartitionScheme
from quayside.operators.joins import spread_join
from quayside.sources.scratch import Staged

# Target number of shingles per block. Each set counts as at least 64 shingles.
BLOCK_SHINGLES = 1 << 16

_POOL_KEYS = ["pool", "connected"]
_BLOCK_KEYS = ["weight", *_POOL_KEYS, "part"]


def find_verified_edges(
    sets: DataFrame, lookups: DataFrame, scheme: PartitionScheme, exhaustive: bool
) -> Staged:
    """Return enough verified edges ``(a, b)`` to connect all similar deduplicated sets.

    ``sets`` has columns ``node``, ``copies`` and ``shingles``; ``lookups`` maps sets to posting lists.
    If ``exhaustive``, ``partners`` summed per ``a`` equals the total copies of its similar sets.
    """
    with ExitStack() as stack:

        def stage(df: DataFrame) -> Staged:
            return stack.enter_context(frames.settle(df))

        members = stage(_verify_hubs(sets.drop("copies"), lookups, scheme)).rows
        components = smallest_reachable(
            stage(members.selectExpr("node AS a", "hub AS b"))
        )
        assignments = stage(
            _assign_blocks(stage(members.join(components, "node")).rows)
        )
        by_block = lookups.join(assignments.rows, "node").groupBy("list", *_BLOCK_KEYS)
        flag_aggs = (
            bool_or(name).alias(name) for name in ("probes", "guest", "indexed")
        )
        block_pairs = stage(
            _find_candidate_block_pairs(
                stage(by_block.agg(*flag_aggs)).rows, exhaustive
            )
        ).rows
        hub_edges = members.where("linked AND node != hub").select(
            "node", "hub", lit(0)
        )
        return frames.settle(
            _verify_block_pairs(block_pairs, assignments.rows, sets, scheme).union(
                hub_edges
            )
        )


def _verify_hubs(
    sets: DataFrame, lookups: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    """Return each set's ``size``, ``hub`` (itself if none) and ``linked`` (similar to its hub)."""
    # Use one centrality per set across bands, so a cluster spanning a band boundary gets one hub.
    max_centrality = F.max("centrality").over(Window.partitionBy("node"))
    hub_candidates = lookups.where("centrality IS NOT NULL").withColumn(
        "centrality", max_centrality
    )
    list_hubs = hub_candidates.groupBy("list").agg(
        max_by("node", "centrality").alias("hub"), F.max("centrality").alias("top")
    )
    probed_hubs = spread_join(
        lookups.where("probes").select("node", "list"), list_hubs, ["list"]
    )
    hubs = probed_hubs.groupBy("node").agg(max_by("hub", "top")).toDF("member", "hub")
    # Both joins use the same rows and join key, so Spark shuffles the shingles only once.
    sets = sets.where("node IS NOT NULL")
    members = spread_join(
        sets.toDF("member", "own"), hubs, ["member"], "left"
    ).selectExpr(
        "member AS node",
        "coalesce(hub, member) AS hub",
        "bigint(size(own)) AS size",
        "if(hub != member, own, NULL) AS shingles",
    )
    pairs = spread_join(members, sets.toDF("hub", "hub_shingles"), ["hub"])
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = col("size") + size("hub_shingles")
    pair_stats = pairs.select(
        "node", "hub", "size", overlap.alias("shared"), total_size.alias("total")
    )
    is_linked = expr("node = hub") | scheme.similar(col("shared"), col("total"))
    return pair_stats.select("node", "size", "hub", is_linked.alias("linked"))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each set a ``pool`` and a ``part`` within it, with the average ``weight`` per part.

    Sets linked to the same hub form a ``connected`` pool if they fill at least half a block or make
    up their entire ``component``. The component's remaining sets share one pool, where small groups
    with the same hub are kept in the same part.
    """
    weight = F.sum(greatest("size", lit(64))).alias("weight")
    hub_groups = members.groupBy("component", "hub", "linked").agg(weight)
    is_small = 2 * col("weight") < BLOCK_SHINGLES
    is_large_linked = col("linked") & ~is_small
    component_stats = hub_groups.groupBy("component").agg(
        count("*").alias("families"),
        F.sum(when(~is_large_linked, col("weight"))).alias("rest"),
    )
    is_connected = is_large_linked | (col("linked") & (col("families") == 1))
    pools = spread_join(hub_groups, component_stats, ["component"]).select(
        "hub",
        "linked",
        is_small.alias("light"),
        is_connected.alias("connected"),
        when(is_connected, col("hub")).otherwise(col("component")).alias("pool"),
        when(is_connected, col("weight")).otherwise(col("rest")).alias("total"),
    )
    num_parts = ceil(col("total") / BLOCK_SHINGLES)
    return spread_join(members, pools, ["hub", "linked"]).select(
        "node",
        ceil(col("total") / num_parts).alias("weight"),
        *_POOL_KEYS,
        pmod(xxhash64(expr("if(light, hub, node)")), num_parts).alias("part"),
    )


def _find_candidate_block_pairs(lookups: DataFrame, exhaustive: bool) -> DataFrame:
    """Return the block pairs with candidates still to verify. ``left`` has the lower weight.

    Probes are joined to pools first, so pairs within a connected pool can be pruned before they are
    expanded. Similar sets in the same band always find each other, so a match must occur in both
    directions unless it comes from a cross-band (``guest``) probe.
    """
    block_key = struct(*_BLOCK_KEYS)
    pool_key = struct(*_POOL_KEYS)
    probes = lookups.where("probes").select("list", "guest", block_key.alias("own"))
    postings = lookups.where("indexed").select(
        "list", pool_key.alias("met"), block_key.alias("other")
    )
    pool_matches = spread_join(
        probes, postings.select("list", "met").distinct(), ["list"]
    )
    if not exhaustive:
        pool_matches = pool_matches.where(
            "NOT (own.connected AND met.connected AND own.pool = met.pool)"
        )
    return (
        spread_join(pool_matches, postings, ["list", "met"])
        .groupBy(
            least("own", "other").alias("left"), greatest("own", "other").alias("right")
        )
        .agg(
            expr("any(guest) OR any(own <= other) AND any(own >= other)").alias(
                "needed"
            )
        )
        .where("needed")
        .drop("needed")
    )


def _verify_block_pairs(
    block_pairs: DataFrame,
    assignments: DataFrame,
    sets: DataFrame,
    scheme: PartitionScheme,
) -> DataFrame:
    """Verify block pairs, shuffling smaller blocks to larger ones in roughly block-sized batches.

    A block paired with itself is compared in place, without shuffling a second copy.
    """
    required_blocks = block_pairs.select(
        explode(array("left", "right")).alias("block")
    ).distinct()
    members = assignments.select("node", struct(*_BLOCK_KEYS).alias("block")).join(
        required_blocks, "block"
    )
    blocks = members.join(sets, "node").groupBy("block")
    blocks = blocks.agg(collect_list(struct("node", "copies", "shingles")))

    def join_block_sets(df: DataFrame, side: str) -> DataFrame:
        # A sort-merge join streams its output row by row, however many pairs reference a block.
        return spread_join(df, blocks.toDF(side, f"{side}_sets").hint("merge"), [side])

    cross_pairs = block_pairs.where("left != right")
    self_pairs = block_pairs.where("left = right").select("right")
    batch_counts = cross_pairs.groupBy("right").agg(
        ceil(F.sum("left.weight") / BLOCK_SHINGLES).alias("n")
    )
    left_batches = (
        join_block_sets(spread_join(cross_pairs, batch_counts, ["right"]), "left")
        .groupBy("right", pmod(xxhash64("left"), col("n")))
        .agg(flatten(collect_list("left_sets")).alias("left_sets"))
        .select("right", "left_sets")
        .unionByName(self_pairs, allowMissingColumns=True)
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        for batch in batches:
            pairs = zip(batch["left_sets"], batch["right_sets"])
            edges = [
                edge
                for a, b in pairs
                for edge in _compare_blocks(a.values, b.values, scheme)
            ]
            if edges:
                yield dict(zip(("a", "b", "partners"), zip(*edges)))

    left_sets = coalesce("left_sets", "right_sets").alias("left_sets")
    paired_sets = join_block_sets(left_batches, "right").select(left_sets, "right_sets")
    return frames.map_partitions(
        paired_sets, verify_partition, "a long, b long, partners long"
    )


def _compare_blocks(
    left: pa.StructArray, right: pa.StructArray, scheme: PartitionScheme
) -> Iterator[tuple[int, int, int]]:
    """Compute exact overlaps between two blocks and yield just enough edges to connect similar sets.

    Each set's partner count is emitted on a self-loop.
    """
    left_sets, right_sets = (
        RaggedArray.from_arrow(side.field("shingles")) for side in (left, right)
    )
    tokens, token_ids = np.unique(
        np.concatenate([left_sets.values, right_sets.values]), return_inverse=True
    )
    left_token_ids, right_token_ids = np.split(token_ids, [len(left_sets.values)])
    nodes = right.field("node").to_numpy()
    copies = right.field("copies").to_numpy()
    labels = nodes.copy()
    partner_counts = np.zeros_like(copies)
    in_left_set = np.zeros(len(tokens), bool)
    for row, row_token_ids in enumerate(RaggedArray(left_token_ids, left_sets.bounds)):
        in_left_set[row_token_ids] = True
        overlap = RaggedArray(in_left_set[right_token_ids], right_sets.bounds).sums()
        in_left_set[row_token_ids] = False
        if (
            is_similar := scheme.similar(
                overlap, right_sets.counts + len(row_token_ids)
            )
        ).any():
            node, matched_labels = left.field("node")[row].as_py(), np.unique(
                labels[is_similar]
            )
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
            yield from (
                (node, label, 0) for label in matched_labels.tolist() if label != node
            )
            yield node, node, int(copies[is_similar & (nodes != node)].sum())
            # Avoid double counting: in a self-comparison, every set also appears on the left.
            if node not in nodes:
                partner_counts[is_similar] += left.field("copies")[row].as_py()
    yield from (
        (node, node, n) for node, n in zip(nodes.tolist(), partner_counts.tolist()) if n
    )
