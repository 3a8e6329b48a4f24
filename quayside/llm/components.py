"""Label linked documents with the minimum id in their connected component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import frames
from quayside.operators.components import connected_components
from quayside.operators.joins import spread_join
from quayside.sources.scratch import Staged

# A task needs about 100 MB and one second to process this many edges.
LINKS_PER_TASK = 1_000_000


def smallest_reachable(edges: Staged) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    The edges are split into at least two bounded partitions, each reduced locally to star graphs.
    These are merged by distributed contraction, so one code path handles every input size.
    """
    num_partitions = max(edges.count // LINKS_PER_TASK + 1, 2)
    star_edges = frames.map_partitions(
        edges.rows.repartition(num_partitions), _compute_star_edges, "a long, b long"
    )
    labels = connected_components(star_edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return spread_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "least AS component"
    )


def _compute_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield {"a": nodes, "b": nodes[parents]}
