"""Tests that sketch estimates stay within their stated error bounds."""

from __future__ import annotations

import pytest

from quayside.operators import sketches
from quayside.queries import audits_sql, batches_sql, estimates
from tests.compare import assert_rows_equal, connect_duckdb, get_executed_plan


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = {
        row[0]: row
        for row in connect_duckdb(folder).sql(audits_sql.QUALITY_PROFILE).fetchall()
    }
    rows = estimates.approx_quality_profile(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(row[:3] for row in exact.values())
    for column_name, total, non_null_count, estimate, uniqueness in rows:
        assert is_close(estimate, exact[column_name][3]) and estimate <= non_null_count
        assert uniqueness == pytest.approx(100 * estimate / total)


def test_approx_quantiles_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT codigoarancel, list(fobunitario) FROM stored_exports
        WHERE fobunitario > 0 GROUP BY 1"""
    )
    values_by_code = dict(exact.fetchall())
    for code, count, *quantiles in estimates.approx_unit_value_quantiles(
        spark, folder
    ).collect():
        values = values_by_code.pop(code)
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.01) * count
            )
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * count
            )
    assert not values_by_code


def test_approx_heavy_hitters_are_within_tolerance(spark, folder):
    exact = (
        connect_duckdb(folder)
        .table("stored_exports")
        .aggregate("nro_exportador, count(*)")
    )
    counts = dict(exact.fetchall())
    total = sum(counts.values())
    rows = estimates.approx_heavy_exporters(spark, folder).collect()
    heavy_hitters = {
        exporter for exporter, count in counts.items() if count >= total / 100
    }
    assert {row.nro_exportador for row in rows} >= heavy_hitters
    for exporter, estimate, reported_total in rows:
        assert counts[exporter] >= total / 200 and reported_total == total
        assert abs(estimate - counts[exporter]) <= total / 400


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS nro_exportador",
        "if(id < 0, id, NULL) AS never",
    )
    ((exporter, estimate, _),) = sketches.find_heavy_hitters(df).collect()
    assert exporter == -1 and abs(estimate - 4000) <= 1000
    exporter_stats, all_null_stats = sketches.estimate_profile(df, df.columns).collect()
    assert (
        is_close(exporter_stats.distinct_estimate, 394_402)
        and all_null_stats.distinct_estimate == 0
    )


def test_estimates_all_ranges_without_shuffling_sketches_per_range(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    first_day_sql, num_days = "DATE '2024-12-01'", 70
    facts_df = spark.range(num_days).selectExpr(
        f"{first_day_sql} + int(2 * id) AS fechaacept",
        "id % 3 AS nro_exportador",
        "id AS numeroident",
    )
    requests_df = spark.range(num_days * num_days).selectExpr(
        "id",
        f"{first_day_sql} + int(2 * (id div {num_days}) - 1) AS start_date",
        f"{first_day_sql} + int(2 * (id % {num_days})) AS end_date",
    )
    result_df = sketches.estimate_range_counts(
        requests_df, sketches.build_daily_sketches(facts_df)
    )
    expected_counts = (
        max(end - start + 1, 0) for start in range(num_days) for end in range(num_days)
    )
    assert_rows_equal(
        result_df,
        [(request_id, n, min(n, 3), n) for request_id, n in enumerate(expected_counts)],
    )
    union_nodes = [
        line
        for line in get_executed_plan(result_df).splitlines()
        if "hll_union_agg" in line
    ]
    assert union_nodes and not any("start_date" in line for line in union_nodes)


def test_approx_range_counts_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT request_id, (count(numeroident), count(DISTINCT nro_exportador),
            count(DISTINCT numeroident), (first_day, last_day))
        FROM ({batches_sql.VALID_REQUESTS})
        LEFT JOIN stored_exports ON fechaacept BETWEEN first_day AND last_day
        GROUP BY request_id, first_day, last_day"""
    )
    expected_by_request = dict(exact.fetchall())
    results_by_range = {}
    for request_id, *result in estimates.approx_range_exporters(
        spark, folder
    ).collect():
        row_count, exporter_count, declaration_count, date_range = (
            expected_by_request.pop(request_id)
        )
        assert result[0] == row_count and (row_count or result == [0, 0, 0])
        assert is_close(result[1], exporter_count) and is_close(
            result[2], declaration_count
        )
        assert results_by_range.setdefault(date_range, result) == result
    assert not expected_by_request
