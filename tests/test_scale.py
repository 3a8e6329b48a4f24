"""Tests for operators that distribute large and skewed inputs, and for their query plans."""

from __future__ import annotations

import io
import math
import random
import re
from contextlib import redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    last,
    lit,
    rank,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from quayside.functions.calendar import expand_to_full_weeks
from quayside.layouts import EXPORTS
from quayside.operators import curation, joins, ordering
from quayside.operators.components import connected_components
from quayside.operators.facts import filter_by_acceptance_date
from quayside.operators.rankings import weekly_totals
from quayside.queries import audits, reports
from quayside.sources.dataset import read_raw, read_stored
from quayside.sources.scratch import stage
from tests.compare import assert_rows_equal, get_executed_plan
from tests.rows import create_df, item


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, configure):
    """Run a test with broadcast joins enabled, then disabled to simulate large inputs."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return request.param


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(5)
    edge_values = [0.0, -0.0, 1e-9, -1e300, 1e300, 7.0, 7.0001]
    values = [
        rng.choice([rng.choice(edge_values), round(rng.gauss(0, 3), 2)])
        for _ in range(1500)
    ]
    rows = [(rng.randrange(3), row_id, value) for row_id, value in enumerate(values)]
    return create_df(spark, "key int, id int, value double", [*rows, (9, 0, 1.0)])


@pytest.mark.parametrize(("lookup_rows", "broadcast"), [(10, True), (3_000_000, False)])
def test_lookup_join_broadcasts_only_small_tables(spark, lookup_rows, broadcast):
    joined_df = joins.lookup_join(
        spark.range(5), stage(spark.range(3, lookup_rows)), ["id"]
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert_rows_equal(joined_df, [(3,), (4,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    lookup_df = spark.range(20_000).groupBy(expr("id div 2 AS key")).count()
    joined_df = joins.spread_join(skewed_df, lookup_df, ["key"], how)
    assert "skew=true" in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))


def test_ranks_match_window_rank(scores, either_join):
    window_rank = rank().over(Window.partitionBy("key").orderBy(desc("value")))
    ranked_df = ordering.with_rank(stage(scores), ["key"], col("value"))
    assert_rows_equal(
        ranked_df.select("key", "id", "rank"), scores.select("key", "id", window_rank)
    )


@pytest.mark.parametrize("odd_share", [0.3, 1])
def test_ranks_match_window_rank_for_null_nan_tied_and_clustered_scores(
    spark, odd_share
):
    rng = random.Random(6)
    edge_values = [None, math.nan] + [math.inf, -math.inf, 5.0, 5.0] * (odd_share < 1)
    values = [
        rng.choice(edge_values) if rng.random() < odd_share else 9 + n * 1e-9
        for n in range(2000)
    ]
    rows = [
        (rng.choice([None, 1]), row_id, value) for row_id, value in enumerate(values)
    ]
    scores_df = create_df(spark, "key int, id int, value double", rows)
    window_rank = rank().over(Window.partitionBy("key").orderBy(desc("value")))
    ranked_df = ordering.with_rank(stage(scores_df), ["key"], col("value"))
    assert_rows_equal(
        ranked_df.select("key", "id", "rank"),
        scores_df.select("key", "id", window_rank),
    )


def test_ranking_distributes_tied_and_clustered_scores_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    staged = stage(spark.range(20_000).withColumn("key", lit(0)))
    ranked_df = ordering.with_rank(
        staged, ["key"], expr("if(id % 2 = 0, 1, 9 + id * 1e-9)")
    )
    partition_sizes = (
        ranked_df.groupBy(spark_partition_id()).agg(count("rank")).collect()
    )
    assert max(row_count for _, row_count in partition_sizes) < 5000


def test_running_aggregates_carry_across_blocks(scores):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_value = expr("if(id % 97 = 0, value, NULL)")
    block_id = expr("id div 40")
    result_df = ordering.with_preceding_aggregates(
        scores,
        ["key"],
        col("id"),
        block_id,
        sums={"n": col("id")},
        latest={"v": sparse_value},
    )
    window_aggs = zeroifnull(F.sum("id").over(preceding_window)), last(
        sparse_value, ignorenulls=True
    ).over(preceding_window)
    assert_rows_equal(
        result_df.select("key", "id", "n", "v"),
        scores.select("key", "id", *window_aggs),
    )


def test_order_statistics_match_full_sort(scores, either_join):
    positions = {"low": lit(0), "middle": expr("size div 2"), "high": expr("size - 1")}
    sorted_groups = (
        scores.groupBy("key").agg(sort_array(collect_list("value"))).collect()
    )
    assert_rows_equal(
        ordering.order_statistics(scores, ["key"], "value", positions),
        [
            (key, len(values), values[0], values[len(values) // 2], values[-1])
            for key, values in sorted_groups
        ],
    )


def test_range_join_matches_each_day_once_per_range(spark, either_join):
    days = [date.min, date.max, *(date(2024, 12, 20) + timedelta(n) for n in range(40))]
    ranges = [(start, end) for start in days for end in days]
    joined_df = joins.join_days_in_range(
        create_df(spark, "start_date date, end_date date", ranges),
        create_df(spark, "day date", zip(days)),
        "day",
    )
    assert not re.search("NestedLoop|Cartesian", get_executed_plan(joined_df))
    expected = [
        (start, end, day)
        for start, end in ranges
        for day in days
        if start <= day <= end
    ]
    assert_rows_equal(joined_df, expected)


def test_connected_components_of_long_path_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1050)]
        + [(-5, -5)]
    )
    labels_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_rows_equal(
        components_df.drop("component"), [(0, 300, 301), (1000, 1049, 50), (-5, -5, 1)]
    )


def test_date_range_queries_prune_month_partitions(spark, warehouse):
    days = ["2024-06-01", "2025-03-31", "2025-04-02", "2025-09-01"]
    warehouse.adopt(
        {EXPORTS: create_df(spark, "stored_exports", [item(day=day) for day in days])}
    )
    warehouse.build_models()
    # Corrupt the partitions that should be pruned so that reading them fails.
    for uri in warehouse.facts.read([(2024, 6), (2025, 9)]).inputFiles():
        part_file = Path(uri.removeprefix("file://"))
        part_file.with_name(f".{part_file.name}.crc").unlink(missing_ok=True)
        part_file.write_bytes(b"made-up damage")
    assert len(warehouse.weekly_ranking("2025-04-01", "2025-04-30").collect()) == 1
    assert_rows_equal(
        warehouse.daily_trend("2025-04-01", "2025-04-30"), [("2025-04-02", 1.0, 0.0)]
    )


def test_daily_trend_prunes_columns_and_pushes_down_date_filters(
    spark, data_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    (scan,) = re.findall(
        "FileScan.*", get_executed_plan(reports.daily_fob_trend(spark, data_dir))
    )
    assert "GreaterThanOrEqual(fechaacept,2025-03-" in scan
    assert "LessThanOrEqual(fechaacept,2025-04-30)" in scan
    assert "struct<fechaacept:date,fobunitario:double>" in scan


def test_weekly_totals_prune_columns_and_push_down_date_filters(
    spark, data_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    week_bounds = expand_to_full_weeks("2025-04-01", "2025-04-30")
    totals_df = weekly_totals(
        filter_by_acceptance_date(read_stored(spark, data_dir, EXPORTS), *week_bounds)
    )
    (scan,) = re.findall("FileScan.*", get_executed_plan(totals_df))
    assert "GreaterThanOrEqual(fechaacept,2025-03-31)" in scan
    assert "LessThanOrEqual(fechaacept,2025-05-04)" in scan
    assert "struct<fechaacept:date,nro_exportador:bigint,fobunitario:double>" in scan


def test_packages_are_prefiltered_at_scan_and_shuffled_once(spark, data_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(reports.average_weight_per_package(spark, data_dir))
    package_subplan = plan[plan.index("FileScan") :]
    assert package_subplan.count("Exchange") == 1
    assert package_subplan.index("Exchange") < package_subplan.index("substring(")
    ids_df = spark.range(-50_000, 50_000)
    filtered_df = joins.prefilter_by_key_range(
        ids_df, ids_df.where("id IN (-7, 30000)"), "id"
    )
    assert (
        filtered_df.where("id IN (-7, 30000)").count() == 2
        and filtered_df.count() == 2048
    )


def test_quality_profile_uses_single_scan(spark, data_dir):
    assert (
        get_executed_plan(audits.quality_recommendations(spark, data_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_top_exporters_apply_group_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(reports.top_exporters_per_tariff(spark, data_dir))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


def test_curation_parses_values_once_and_codegen_stays_under_jit_limit(
    spark, data_dir, configure
):
    configure("spark.sql.adaptive.enabled", False)
    curated_df = curation.curate(read_raw(spark, data_dir, EXPORTS), EXPORTS)
    plan = get_executed_plan(curated_df)
    assert (
        plan.count("Exchange") == 1
        and plan.count("{7,8}") == 1
        and "Python" not in plan
    )
    with redirect_stdout(io.StringIO()) as output:
        curated_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue()))) < 8000
    )
