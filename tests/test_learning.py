"""Tests that models beat their baselines on held-out rows without data leakage."""

from __future__ import annotations

import math
import random
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from quayside.learning.anomalies import compute_anomaly_scores
from quayside.learning.package_counts import predict_package_counts
from quayside.learning.segments import segment_exporters
from quayside.learning.unit_values import impute_unit_values
from quayside.learning.volumes import forecast_declarations
from quayside.queries import estimates
from quayside.sources.dataset import read_stored_tables
from tests.compare import assert_rows_equal, connect_duckdb
from tests.rows import create_df, item, make_package_row

CUTOFF_DATE = "2025-04-01"
TRAINING_DATE_RANGE = ("2024-05-01", "2025-03-31")

parametrize_data_dirs = pytest.mark.parametrize(
    "tables", ["data_dir", "odd_dir", "empty_dir"]
)

DECLARATIONS_SQL = f"""
    SELECT numeroident, actual, actual IS NOT NULL AND day < '{CUTOFF_DATE}' AS training
    FROM (SELECT numeroident, min(fechaacept) AS day FROM stored_exports GROUP BY 1)
    LEFT JOIN (SELECT numeroident, sum(cantidadbulto) AS actual FROM stored_packages
        GROUP BY 1 HAVING actual > 0) USING (numeroident)"""


def run_sql_on_result(input_dir, result_df, sql):
    """Run SQL in DuckDB with the model output registered as ``result``; return the first row."""
    connection = connect_duckdb(input_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(sql).fetchall()[0]


def test_unit_value_model_beats_median_baseline_without_leakage(spark, data_dir):
    facts_df, _ = read_stored_tables(spark, data_dir)
    model = impute_unit_values(facts_df, CUTOFF_DATE)
    metrics = run_sql_on_result(
        data_dir,
        model.rows,
        f"""SELECT count(*), avg(abs(ln(predicted_fob / fobunitario))), avg(abs(ln(fobunitario / (
            SELECT median(fobunitario) FROM stored_exports
            WHERE fobunitario > 0 AND fechaacept < '{CUTOFF_DATE}'))))
        FROM stored_exports JOIN result USING (nro_exportador, codigoarancel)
        WHERE fobunitario > 0 AND fechaacept >= '{CUTOFF_DATE}'""",
    )
    assert metrics[1] <= 0.6 * metrics[2]
    assert astuple(model.evaluation) == pytest.approx(metrics, rel=1e-3)

    factor = expr(f"if(fechaacept < '{CUTOFF_DATE}', 1, 9)")
    perturbed_df = facts_df.withColumn("fobunitario", col("fobunitario") * factor)
    assert_rows_equal(impute_unit_values(perturbed_df, CUTOFF_DATE).rows, model.rows)


@parametrize_data_dirs
def test_imputes_unit_value_for_every_exporter_and_tariff_code(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    rows = estimates.impute_unit_values(spark, input_dir).collect()
    expected = connect_duckdb(input_dir).sql(
        """SELECT nro_exportador, codigoarancel, count(*) FILTER (fobunitario = 0)
        FROM stored_exports GROUP BY ALL"""
    )
    assert_rows_equal([row[:3] for row in rows], expected.fetchall())
    assert all(0 < row.predicted_fob < math.inf for row in rows)


def test_package_count_model_beats_median_baseline_without_leakage(spark, data_dir):
    facts_df, packages_df = read_stored_tables(spark, data_dir)
    model = predict_package_counts(facts_df, packages_df, CUTOFF_DATE)
    metrics = run_sql_on_result(
        data_dir,
        model.rows,
        f"""SELECT count(actual_packages), avg(abs(ln(predicted_packages / actual_packages))),
            avg(abs(ln(actual_packages / (
                SELECT median(actual) FROM ({DECLARATIONS_SQL}) WHERE training))))
        FROM result""",
    )
    assert metrics[1] <= 0.75 * metrics[2]
    assert astuple(model.evaluation) == pytest.approx(metrics, rel=1e-3)

    train_packages_df = packages_df.join(model.rows, "numeroident", "left_anti")
    no_holdout_df = predict_package_counts(
        facts_df, train_packages_df, CUTOFF_DATE
    ).rows
    assert_rows_equal(
        no_holdout_df.drop("actual_packages"), model.rows.drop("actual_packages")
    )


@parametrize_data_dirs
def test_predicts_package_count_for_every_non_training_declaration(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    rows = estimates.predict_package_counts(spark, input_dir).collect()
    non_training_sql = (
        f"SELECT numeroident, actual FROM ({DECLARATIONS_SQL}) WHERE NOT training"
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        connect_duckdb(input_dir).sql(non_training_sql).fetchall(),
    )
    assert all(0 < row.predicted_packages < math.inf for row in rows)


def test_predictions_are_null_only_without_training_data(spark):
    items = [item(1, fob=6, weight=0), item(2, "2025-06-01", code=7)]
    facts_df = create_df(spark, "stored_exports", items)
    packages_df = create_df(spark, "stored_packages", [make_package_row(1, 4)])
    assert {
        row[3] for row in impute_unit_values(facts_df, CUTOFF_DATE).rows.collect()
    } == {None}
    assert {
        row[2]
        for row in predict_package_counts(
            facts_df, packages_df, CUTOFF_DATE
        ).rows.collect()
    } == {None}
    assert_rows_equal(
        impute_unit_values(facts_df, "2025-05-01").rows,
        [(10, 100, 0, 6), (10, 7, 0, 6)],
    )
    assert_rows_equal(
        predict_package_counts(facts_df, packages_df, "2025-05-01").rows, [(2, None, 4)]
    )


def test_forecast_beats_mean_baseline_without_leakage(spark, data_dir):
    facts_df, _ = read_stored_tables(spark, data_dir)
    model = forecast_declarations(facts_df, *TRAINING_DATE_RANGE, 30)
    metrics = run_sql_on_result(
        data_dir,
        model.rows,
        f"""SELECT count(*), avg(abs(forecast - actual)), avg(abs(actual - (
            SELECT count(DISTINCT (fechaacept, codigoarancel // 1000000, numeroident)) / 335
            FROM stored_exports WHERE fechaacept BETWEEN '{TRAINING_DATE_RANGE[0]}' AND '{TRAINING_DATE_RANGE[1]}')))
        FROM (SELECT sum(forecast) AS forecast, sum(actual) AS actual
            FROM result GROUP BY forecast_day)""",
    )
    assert metrics[1] <= 0.75 * metrics[2]
    assert astuple(model.evaluation) == pytest.approx(metrics)

    no_holdout_df = forecast_declarations(
        facts_df.where(f"fechaacept < '{CUTOFF_DATE}'"), *TRAINING_DATE_RANGE, 30
    ).rows
    assert_rows_equal(no_holdout_df.drop("actual"), model.rows.drop("actual"))


@parametrize_data_dirs
def test_forecast_covers_every_training_chapter_and_forecast_day(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    rows = estimates.forecast_daily_declarations(spark, input_dir).collect()
    expected = connect_duckdb(input_dir).sql(f"""WITH items AS (
            SELECT *, floor(codigoarancel / 1e6)::BIGINT AS chapter FROM stored_exports)
        SELECT chapter, fechaacept, count(DISTINCT numeroident)
        FROM (SELECT DISTINCT chapter, DATE '{CUTOFF_DATE}' + unnest(range(30))::INT AS fechaacept
            FROM items WHERE items.fechaacept BETWEEN '{TRAINING_DATE_RANGE[0]}' AND '{TRAINING_DATE_RANGE[1]}')
        LEFT JOIN items USING (chapter, fechaacept) GROUP BY ALL""")
    assert_rows_equal([row[:3] for row in rows], expected.fetchall())
    assert all(0 <= row.forecast < math.inf for row in rows)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_segments_are_compact_and_non_empty(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    rows = estimates.exporter_segments(spark, input_dir).collect()
    expected_features = connect_duckdb(input_dir).sql(
        """SELECT nro_exportador, count(*), count(DISTINCT codigoarancel),
            avg(greatest(fobunitario, 0)), avg(greatest(pesobrutoitem, 0))
        FROM stored_exports WHERE nro_exportador <> 0 GROUP BY 1"""
    )
    assert_rows_equal([row[:5] for row in rows], expected_features.fetchall())

    points = np.log1p([row[1:5] for row in rows])
    points = (points - points.mean(axis=0)) / np.maximum(points.std(axis=0), 1e-9)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.9


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, distinct_points):
    fob_values = [1 + i / 1000 for i in range(distinct_points)]
    fob_values += fob_values[:1] * 200
    rows = [item(exporter=i + 1, fob=fob) for i, fob in enumerate(fob_values)]
    actual = segment_exporters(create_df(spark, "stored_exports", rows)).collect()
    assert {row.segment for row in actual} == set(range(distinct_points))


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = random.Random(4)
    anomalies = {
        1: "unit_value",
        2: "item_weight",
        3: "weight_per_package",
        4: "unit_value",
    }
    items, packages = [], []
    for declaration_id in range(600):
        # The two products differ in scale by 1000x, so no anomaly is an outlier in the raw values.
        code, scale = [(1_000_000, 1), (2_000_000, 1000)][declaration_id % 2]
        anomaly_factor = 100 if scale == 1 else 0.01
        fob, weight, weight_per_package = (
            scale
            * rng.lognormvariate(0, 0.2)
            * (anomaly_factor if anomalies.get(declaration_id) == feature else 1)
            for feature in ("unit_value", "item_weight", "weight_per_package")
        )
        items.append(
            item(
                declaration_id,
                exporter=declaration_id % 7,
                fob=fob,
                weight=weight,
                code=code,
            )
        )
        packages.append(make_package_row(declaration_id, weight / weight_per_package))
    items += [item(999, fob=0, weight=0), *[item(4, exporter=4, code=1_000_000)] * 5]
    items += [item(10, exporter=3, fob=-1, code=1_000_000), item(700, fob=0, weight=-1)]
    packages.append(make_package_row(12, -0.001))

    scores_df = compute_anomaly_scores(
        create_df(spark, "stored_exports", items),
        create_df(spark, "stored_packages", packages),
    )
    ranked_rows = sorted(scores_df.collect(), key=lambda row: -(row.anomaly_score or 0))
    reasons = [(row.numeroident, row.main_reason) for row in ranked_rows]
    assert dict(reasons[:3]) == dict.fromkeys((10, 12, 700), "impossible_value")
    assert dict(reasons[3:7]) == anomalies
    last_row = ranked_rows[-1]
    assert (last_row.numeroident, last_row.aspects_judged, last_row.anomaly_score) == (
        999,
        0,
        None,
    )


@parametrize_data_dirs
def test_anomaly_score_is_finite_for_every_scorable_declaration(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    rows = estimates.declaration_anomaly_scores(spark, input_dir).collect()
    expected_ids = connect_duckdb(input_dir).sql(
        "SELECT DISTINCT numeroident FROM stored_exports"
    )
    assert_rows_equal([row[:1] for row in rows], expected_ids.fetchall())
    for row in rows:
        is_scorable = row.aspects_judged or row.impossible_rows
        assert (
            0 <= row.anomaly_score < math.inf
            if is_scorable
            else row.anomaly_score is None
        )
