from __future__ import annotations

from datetime import date

import pytest

from quayside.operators import (
    declarations,
    exporters,
    quality,
    rankings,
    tariffs,
    trends,
    weights,
)
from quayside.operators.facts import fact_rows
from quayside.queries import audits, reports
from quayside.sources.dataset import read_table
from tests import brute_force
from tests.compare import assert_rows_equal, connect_duckdb
from tests.rows import create_df, item, make_package_row

parametrize_data_dirs = pytest.mark.parametrize(
    "tables", ["data_dir", "odd_dir", "empty_dir"]
)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        item(1, "2025-03-30", exporter=10, fob=100, weight=10),
        item(1, "2025-03-30", exporter=10, fob=300, weight=30),
        item(2, "2025-03-31", exporter=10, fob=0, weight=20),
        item(3, "2025-04-02", exporter=20, fob=50, weight=8),
        item(4, "2025-04-02", exporter=30, fob=50, weight=6),
        item(5, "2025-04-04", exporter=40, fob=25, weight=9),
        item(6, "2025-04-07", exporter=10, fob=75, weight=5),
    ]
    return create_df(spark, "stored_exports", rows)


@pytest.fixture(scope="module")
def packages(spark):
    package_counts = [(1, 1), (1, 2), (1, 5), (2, 0), (3, 4), (5, 3), (9, 7)]
    return create_df(
        spark, "stored_packages", [make_package_row(*args) for args in package_counts]
    )


def test_daily_trend_compares_with_previous_day_with_data(facts):
    assert_rows_equal(
        trends.daily_trend(facts),
        [
            ("2025-03-30", 200, None),
            ("2025-03-31", 0, -100),
            ("2025-04-02", 50, None),
            ("2025-04-04", 25, -50),
            ("2025-04-07", 75, 200),
        ],
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2025-04-04", "2025-04-07"),
        ("2025-04-03", "2025-04-03"),
        ("0001-01-01", "9999-12-31"),
        ("2025-04-07", "2025-03-30"),
    ],
)
def test_date_range_filters_trend_without_changing_values(facts, start, end):
    expected = [
        row for row in trends.daily_trend(facts).collect() if start <= row.period <= end
    ]
    assert_rows_equal(trends.daily_trend_between(facts, start, end), expected)


def test_trend_lookback_extends_years_before_date_range(spark):
    facts_df = create_df(
        spark, "stored_exports", [item(day="2015-03-01", fob=4), item(fob=5)]
    )
    trend_df = trends.daily_trend_between(facts_df, "2025-04-01", "2025-04-30")
    assert_rows_equal(trend_df, [("2025-04-01", 5, 25)])


def test_ranking_expands_single_day_to_full_week_and_skips_ranks_after_ties(facts):
    assert_rows_equal(
        rankings.weekly_ranking_between(facts, date(2025, 4, 2), date(2025, 4, 2)),
        [
            ("2025-13", *row)
            for row in [(1, 20, 50), (1, 30, 50), (3, 40, 25), (4, 10, 0)]
        ],
    )


def test_floating_point_error_does_not_break_ties(spark):
    rows = [
        item(exporter=1, fob=0.1),
        item(exporter=1, fob=0.2),
        item(exporter=2, fob=0.3),
    ]
    ranking_df = rankings.weekly_ranking(create_df(spark, "stored_exports", rows))
    assert [row["rank"] for row in ranking_df.collect()] == [1, 1]


def test_weight_per_package_with_and_without_fanout(facts, packages):
    ratios = {
        day.day: ratio for ratio, day in weights.daily_weight(facts, packages).collect()
    }
    assert ratios == {30: 7.5, 31: None, 2: 2, 4: 3}
    date_range = ("2025-01-01", "2025-12-31")
    assert_rows_equal(
        weights.average_weight_between(facts, packages, *date_range), [(12.5 / 3,)]
    )
    assert_rows_equal(
        weights.average_weight_between(facts, packages, *date_range, fanout=False),
        [(10 / 3,)],
    )
    assert_rows_equal(
        weights.average_weight_between(facts, packages, *reversed(date_range)),
        [(None,)],
    )


def test_fact_rows_are_cast_to_fixed_schema(facts):
    retyped_df = facts.limit(1).withColumn("codigoarancel", facts.codigoarancel + 1.5)
    assert_rows_equal(
        fact_rows(retyped_df), [(date(2025, 3, 30), 1, 10, 102, 100.0, 10.0)]
    )


def test_recommendations_report_every_rule_violation(spark):
    df = create_df(
        spark, "NUMEROIDENT bigint, note string", [(1, "a"), (1, "b"), (None, "c")]
    )
    profile_df = quality.profile(df, df.columns)
    recommendations = quality.build_recommendations(profile_df).collect()
    assert_rows_equal(
        [row[:3] for row in recommendations],
        [
            ("numeroident", "low_completeness", 66.67),
            ("numeroident", "id_not_unique", 33.33),
        ],
    )
    for row in recommendations:
        assert f"{row.percentage}%" in row.message and "numeroident" in row.message
    formatted_df = quality.format_profile(quality.with_findings(profile_df))
    assert_rows_equal(
        formatted_df.select("completeness", "validity", "finding"),
        [("66.67%", None, "low_completeness"), ("100.00%", None, None)],
    )


def test_one_duplicate_in_25000_rows_passes_quality_checks(spark):
    df = spark.range(25_000).selectExpr("greatest(id, 1) AS numeroident")
    (recommendation,) = quality.build_recommendations(
        quality.profile(df, df.columns)
    ).collect()
    assert recommendation[:3] == ("*", "all_clear", None) and recommendation.message


def test_validity_checks_use_expected_year_and_accept_zero(spark):
    rows = [item(day="2024-01-01", fob=0), item(fob=-1), item(fob=1), item(fob=None)]
    exports_df = create_df(spark, "stored_exports", rows)
    profile_df = quality.profile(
        exports_df, ["fechaacept", "fobunitario"], expected_year=2024
    )
    assert_rows_equal(
        profile_df.select("validity_check", "validity"),
        [("percentage_in_2024", 25), ("percentage_positive", 50)],
    )


def test_weight_difference_of_exactly_one_percent_is_within_tolerance(spark):
    rows = [
        item(1, weight=7.07, total=7),
        item(2, weight=7.08, total=7),
        item(3, total=0),
    ]
    rows += [item(4, weight=1.005, total=3), item(4, weight=1.01, total=2)]
    assert_rows_equal(
        declarations.find_weight_mismatches(create_df(spark, "stored_exports", rows)),
        [(2, 1, 7, 7.08, 0.08), (4, 2, 3, 2.02, -0.98)],
    )


@parametrize_data_dirs
def test_clipped_values_match_brute_force(request, spark, tables):
    dataset_dir = request.getfixturevalue(tables)
    unit_values = connect_duckdb(dataset_dir).sql(
        "SELECT codigoarancel, fobunitario FROM stored_exports"
    )
    expected = brute_force.clip_values(unit_values.fetchall())
    assert_rows_equal(reports.clipped_reference_values(spark, dataset_dir), expected)


def test_iterative_clipping_removes_masked_outliers(spark):
    unit_values = [(1, 0.1)] * 40 + [(1, 10.0**power) for power in (1, 10, 100)]
    unit_values += [(2, 3.3)] * 7 + [(3, 1.0), (3, -1.0), (0, 5.0)]
    facts_df = create_df(
        spark, "stored_exports", [item(code=code, fob=fob) for code, fob in unit_values]
    )
    expected = brute_force.clip_values(unit_values)
    assert expected[0][:4] == (1, 43, 40, 3)
    assert_rows_equal(tariffs.clipped_values(facts_df), expected)


@parametrize_data_dirs
def test_product_groups_match_brute_force(request, spark, tables):
    dataset_dir = request.getfixturevalue(tables)
    shipments = connect_duckdb(dataset_dir).sql(
        "SELECT nro_exportador, codigoarancel FROM stored_exports"
    )
    expected = brute_force.compute_product_groups(shipments.fetchall())
    assert_rows_equal(reports.exporter_product_groups(spark, dataset_dir), expected)


def test_product_groups_are_transitive_and_respect_both_thresholds(spark):
    shipments = [
        (exporter, exporter + offset) for exporter in range(1, 13) for offset in (0, 1)
    ] * 3
    shipments += [(20, 1)] * 3 + [(20, 100 + n) for n in range(12)]
    shipments += (
        [(21, 1)] * 3
        + [(21, 100 + n) for n in range(13)]
        + [(22, 1)] * 2
        + [(0, 1)] * 5
    )
    facts_df = create_df(
        spark,
        "stored_exports",
        [item(exporter=exporter, code=code) for exporter, code in shipments],
    )
    connected_group = [(exporter, 1, 13) for exporter in (*range(1, 13), 20)]
    assert_rows_equal(
        exporters.product_groups(facts_df), [*connected_group, (21, 21, 1), (22, 22, 1)]
    )


@parametrize_data_dirs
def test_audit_sample_meets_monthly_quotas_and_ignores_row_order(
    request, spark, tables
):
    dataset_dir = request.getfixturevalue(tables)
    population = connect_duckdb(dataset_dir).sql(
        """SELECT numeroident, year(day), month(day), count(*) OVER same_month, items,
            (row_number() OVER (same_month ORDER BY numeroident) - 0.5) / count(*) OVER same_month
        FROM (SELECT numeroident, min(fechaacept) AS day, count(*) AS items
            FROM stored_exports GROUP BY ALL)
        WINDOW same_month AS (PARTITION BY last_day(day))"""
    )
    percentile_ranks = {row[:5]: row[5] for row in population.fetchall()}
    sample = [tuple(row) for row in audits.audit_sample(spark, dataset_dir).collect()]

    months = {row[1:4] for row in percentile_ranks}
    expected_months = [month for month in months for _ in range(0, month[2], 100)]
    assert_rows_equal([row[1:4] for row in set(sample)], expected_months)
    assert (
        abs(sum(percentile_ranks[row] - 0.5 for row in sample))
        <= 1.5 * len(sample) ** 0.5
    )
    shuffled_df = read_table(spark, dataset_dir, "stored_exports").repartition(5)
    assert_rows_equal(declarations.monthly_sample(shuffled_df), sample)
