"""Queries that estimate their results using sketches or models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import EXPORTS
from quayside.learning import anomalies, package_counts, segments, unit_values, volumes
from quayside.operators import sketches
from quayside.operators.requests import split_requests
from quayside.plans.warehouse import Warehouse
from quayside.sources.dataset import read_stored, read_table, read_stored_tables

TRAIN_FROM = date(2024, 5, 1)
TEST_FROM = date(2025, 4, 1)
FORECAST_DAYS = 30


def approx_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored exports, using approximate distinct counts to reduce cost."""
    return sketches.estimate_profile(
        read_stored(spark, data_dir, EXPORTS), EXPORTS.columns
    )


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate unit value quantiles for each tariff code."""
    return sketches.estimate_unit_value_quantiles(read_stored(spark, data_dir, EXPORTS))


def approx_heavy_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exporters that account for at least 1% of all rows, with estimated row counts."""
    return sketches.find_heavy_hitters(read_stored(spark, data_dir, EXPORTS))


def approx_range_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches; use them to estimate exporter and declaration counts per request."""
    sketches_df = sketches.build_daily_sketches(read_stored(spark, data_dir, EXPORTS))
    stored_df = Warehouse.temporary(spark).publish("daily_summaries", sketches_df)
    valid_df, _ = split_requests(read_table(spark, data_dir, "range_requests"))
    return sketches.estimate_range_counts(valid_df, stored_df)


def impute_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a unit value for each exporter and tariff code; log the test error."""
    return unit_values.impute_unit_values(
        read_stored(spark, data_dir, EXPORTS), TEST_FROM
    ).rows


def predict_package_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict package counts for recent declarations and those with none; log the test error."""
    return package_counts.predict_package_counts(
        *read_stored_tables(spark, data_dir), TEST_FROM
    ).rows


def forecast_daily_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's daily declaration counts per tariff chapter; log the forecast error."""
    exports_df = read_stored(spark, data_dir, EXPORTS)
    train_to = TEST_FROM - timedelta(1)
    return volumes.forecast_declarations(
        exports_df, TRAIN_FROM, train_to, FORECAST_DAYS
    ).rows


def exporter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exporters into five segments by size, product range, unit value and item weight."""
    return segments.segment_exporters(read_stored(spark, data_dir, EXPORTS))


def declaration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declaration's anomaly score and reason, relative to its exporter and product."""
    return anomalies.compute_anomaly_scores(*read_stored_tables(spark, data_dir))
