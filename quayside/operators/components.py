"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from quayside.operators.joins import spread_join
from quayside.sources.scratch import frees_scratch, stage


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    Nodes are 64-bit integers, and a label is one of the component's nodes. In each iteration, every
    node merges into the one with the lowest hash among itself and its neighbours. The hash changes
    between iterations, so even a long chain contracts in a logarithmic number of them. Labels are
    then propagated from the last iteration back to the first, so that each join involves only the
    nodes that remained in its iteration.
    """
    graph = stage(_symmetrize_edges(edges))
    label_mappings = []
    while graph.count:
        neighbours = graph.rows.selectExpr("a AS old", "explode(array(a, b)) AS near")
        representative = min_by("near", xxhash64(lit(len(label_mappings) + 1), "near"))
        node_mapping = neighbours.groupBy("old").agg(representative.alias("new"))
        label_mappings.append(
            node_mapping.selectExpr(
                "old", "nvl2(old, coalesce(new, old), NULL) AS component"
            )
        )
        contracted_edges = _relabel(
            _relabel(graph.rows, "a", node_mapping), "b", node_mapping
        )
        graph = stage(contracted_edges.where("a != b").distinct())
    labels = label_mappings.pop() if label_mappings else graph.rows
    for previous_labels in reversed(label_mappings):
        labels = _relabel(previous_labels, "component", labels.toDF("old", "new"))
    return labels.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()


def _relabel(rows: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined_df = spread_join(
        rows, node_mapping.withColumnRenamed("old", column), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("new", column)).select(*rows.columns)
