"""Test label assignment for connected components."""

from __future__ import annotations

from itertools import pairwise

from quayside.operators import components
from tests.compare import assert_rows_equal
from tests.rows import create_df

EDGE_SCHEMA = "a bigint, b bigint"


def test_nodes_that_converge_early_are_relabelled_only_once(spark, monkeypatch):
    original_join = components.spread_join
    relabelled_counts = []

    def join_spy(df, lookup_df, join_keys, how):
        if join_keys == ["component"]:
            relabelled_counts.append(df.count())
        return original_join(df, lookup_df, join_keys, how)

    monkeypatch.setattr(components, "spread_join", join_spy)
    edges = [*pairwise(range(12)), *((node, -node) for node in range(100, 200))]
    labels = dict(
        components.connected_components(create_df(spark, EDGE_SCHEMA, edges)).collect()
    )
    assert (
        all(labels[a] == labels[b] for a, b in edges)
        and len(set(labels.values())) == 101
    )
    assert [count for count in relabelled_counts if count > 12] == [212]


def test_handles_duplicate_edges_null_endpoints_and_empty_graph(spark):
    edges = [(node, None) for node in range(8)] * 2 + [(9, 9)]
    labels_df = components.connected_components(create_df(spark, EDGE_SCHEMA, edges))
    assert_rows_equal(labels_df, [(node, node) for node in (*range(8), 9, None)])
    assert_rows_equal(
        components.connected_components(create_df(spark, EDGE_SCHEMA, [])), []
    )
