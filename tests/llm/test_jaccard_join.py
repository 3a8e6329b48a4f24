"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quayside.llm import components, frames, jaccard_join, jaccard_verify, queries
from quayside.llm.kernels.partitions import PartitionScheme, allocate_units
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    blank_separated,
    collect_sorted_by_id,
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    ngrams,
    words,
    write_tables,
)


def brute_force_groups(texts, width, threshold):
    tokenized = [blank_separated(ascii_lower(text)) for text in texts]
    sets = [
        set(ngrams(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in tokenized
    ]
    labels, min_jaccard = list(range(len(texts))), Fraction(str(threshold))
    degrees = [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (overlap := len(left & right)) and overlap >= min_jaccard * (
            len(left) + len(right) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles), labels[i], degrees[i]) for i, shingles in enumerate(sets)
    ]


def generate_edge_case_texts(seed):
    """Generate clusters near the threshold and band edges, chains, shared prefixes and tiny sets."""
    rng, texts = random.Random(seed), []
    for size in (3, 8, 17, 33, 66, 70, 131, 260):
        original = words(size, (seed, size))
        for _ in range(9):
            texts.append(
                apply_random_edits(
                    original, rng.randint(0, 1 + size // 30), rng.random()
                )
            )
        texts += [
            original[: size - trim] for trim in range(0, size // 3, 1 + size // 20)
        ]
    chain_words = words(400, (seed, "river"))
    prefix = words(60, (seed, "opening"))
    texts += [chain_words[start : start + 100] for start in range(0, 300, 7)]
    texts += [prefix + words(rng.randint(1, 25), rng.random()) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(60)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "WORD"]
    return rng.sample(texts, len(texts))


def test_near_duplicates_query_matches_brute_force(spark, tmp_path):
    boundary_words = [f"w{i}" for i in range(23)]
    texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        *generate_edge_case_texts(0),
    ]
    result = collect_sorted_by_id(
        queries.near_duplicates(
            spark, write_tables(tmp_path, documents=make_document_rows(texts))
        )
    )
    assert list(map(tuple, result)) == list(brute_force_groups(texts, 4, 0.85))
    assert tuple(result[1]) == (1, 17, 0, 1)


@pytest.mark.parametrize(
    ("width", "threshold", "count"),
    [(5, 0.8, False), (2, 0.45, False), (3, 1, True), (3, 0.7, True)],
)
def test_custom_settings_with_small_blocks_match_brute_force(
    spark, monkeypatch, width, threshold, count
):
    monkeypatch.setattr(jaccard_verify, "BLOCK_SHINGLES", 200)
    texts = generate_edge_case_texts(width)
    groups = jaccard_join.find_near_duplicate_groups(
        create_documents_df(spark, texts),
        shingle_words=width,
        threshold=threshold,
        count_links=count,
    )
    expected = [row[: 3 + count] for row in brute_force_groups(texts, width, threshold)]
    assert list(map(tuple, collect_sorted_by_id(groups))) == expected


def test_large_near_duplicate_group_has_fewer_links_than_nodes(spark, monkeypatch):
    link_counts = []

    def spy_smallest_reachable(links):
        link_counts.append(links.count)
        return components.smallest_reachable(links)

    monkeypatch.setattr(jaccard_join, "smallest_reachable", spy_smallest_reachable)
    monkeypatch.setattr(jaccard_verify, "BLOCK_SHINGLES", 1000)
    original = words(132, "original")
    texts = [" ".join(apply_random_edits(original, 1, seed)) for seed in range(600)]
    deduped_rows = jaccard_join.drop_near_duplicates(
        create_documents_df(spark, texts * 2)
    ).collect()
    assert [row.doc_id for row in deduped_rows] == [0] and link_counts[0] < 600


def test_texts_with_only_exact_duplicates_are_grouped_without_indexing(
    spark, monkeypatch
):
    plan_lookups = jaccard_join._plan_lookups
    indexed = {}

    def spy_plan_lookups(sets, scheme):
        indexed.update(sets.select("node", "copies").collect())
        return plan_lookups(sets, scheme)

    monkeypatch.setattr(jaccard_join, "_plan_lookups", spy_plan_lookups)
    original = words(150, "original")
    duplicate = " ".join(words(150, "copied"))
    texts = [
        " ".join(original),
        " ".join(apply_random_edits(original, 1, 0)),
        " ".join(original),
    ]
    texts += [
        duplicate,
        f" {duplicate}",
        duplicate,
        " ".join(words(150, "alone")),
        None,
        None,
        "",
        "",
    ]
    docs = create_documents_df(spark, texts)
    docs = docs.union(docs).union(docs.withColumn("doc_id", lit(None).cast("long")))
    groups = jaccard_join.find_near_duplicate_groups(docs, count_links=True)
    assert list(map(tuple, collect_sorted_by_id(groups))) == brute_force_groups(
        texts, 5, 0.8
    )
    assert indexed == {0: 2, 1: 1}


def test_only_probed_lists_are_verified_and_hubs_share_one_shuffle(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    verify_hubs = jaccard_verify._verify_hubs
    metrics = {}

    def spy_verify_hubs(sets, lookups, scheme):
        probed = lookups.where("probes").select("list")
        metrics["unprobed"] = lookups.select("list").subtract(probed).count()
        members = verify_hubs(sets, lookups, scheme)
        metrics["scans"] = len(
            re.findall("FileScan.*shingles", get_executed_plan(members))
        )
        return members

    monkeypatch.setattr(jaccard_verify, "_verify_hubs", spy_verify_hubs)
    original = words(132, "original")
    texts = [
        *(" ".join(apply_random_edits(original, 2, seed)) for seed in range(6)),
        " ".join(original),
    ]
    texts = [*texts, None, "", "word"] * 2
    docs = create_documents_df(spark, texts)
    docs = docs.union(docs).union(docs.withColumn("doc_id", lit(None).cast("long")))
    groups = jaccard_join.find_near_duplicate_groups(docs, count_links=True)
    assert list(map(tuple, collect_sorted_by_id(groups))) == brute_force_groups(
        texts, 5, 0.8
    )
    assert metrics == {"unprobed": 0, "scans": 1}


def test_deletion_signatures_are_not_counted_before_matching_a_subset(
    spark, monkeypatch
):
    original_settle, plans = frames.settle, []

    def spy_settle(df):
        plans.append(get_executed_plan(df))
        return original_settle(df)

    sets = [(node, list(range(node, 40))) for node in range(3)]
    monkeypatch.setattr(frames, "settle", spy_settle)
    sets = spark.createDataFrame(sets, "node long, shingles array<long>")
    jaccard_join._plan_lookups(sets, PartitionScheme(Fraction(4, 5))).release()
    count_plans = [
        plan for plan in plans if "MapInArrow" in plan and "partial_count" in plan
    ]
    assert count_plans and not any("deleted" in plan for plan in count_plans)


def test_allocate_units_prefers_lowest_cost_segments():
    exact_costs = np.array([0, 900, 0, 5, 0])
    one_edit_costs = np.array([0, 0, 70, 1, 3])
    assert allocate_units(exact_costs, one_edit_costs, 6).tolist() == [2, 0, 1, 1, 2]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]
)
def test_similar_sets_share_a_band_with_more_units_than_differences(threshold):
    scheme = PartitionScheme(threshold)
    for small, large in combinations(range(1, 140), 2):
        overlaps = [n for n in range(small + 1) if scheme.similar(n, small + large)]
        if overlaps:
            band = small.bit_length() - 1
            sizes = np.array([small, large])
            assert len(dict(scheme.bands(sizes))[band]) == 2
            assert scheme.units(sizes, band).min() > small + large - 2 * overlaps[0]
            assert scheme.units(sizes, band).max() <= scheme.segment_count(band)


@pytest.mark.parametrize("per_task", [1000, 25])
def test_connected_components_are_independent_of_partition_count(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    chain = random.Random(0).sample(range(-5, 45), 50)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(90, 99))]
    with frames.settle(spark.createDataFrame(edges, "a long, b long")) as links:
        labels = dict(components.smallest_reachable(links).collect())
    assert labels == dict.fromkeys(chain, -5) | dict.fromkeys(range(90, 100), 90)


def test_small_graph_is_reduced_in_multiple_partitions_and_merged(spark, monkeypatch):
    connected_components = components.connected_components
    partition_counts = []

    def spy_connected_components(star_edges):
        partition_counts.append(star_edges.rdd.getNumPartitions())
        return connected_components(star_edges)

    monkeypatch.setattr(components, "connected_components", spy_connected_components)
    with frames.settle(
        spark.createDataFrame([(3, 2), (2, 1), (7, 7)], "a long, b long")
    ) as links:
        labels = dict(components.smallest_reachable(links).collect())
    assert (labels, partition_counts) == ({1: 1, 2: 1, 3: 1, 7: 7}, [2])
