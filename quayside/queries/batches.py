"""Queries that process a table of date-range requests in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import EXPORTS
from quayside.operators import requests
from quayside.plans.warehouse import Warehouse
from quayside.sources.dataset import read_stored, read_table, read_stored_tables


def batch_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily FOB trend for each ``daily_trend`` request."""
    valid_df = _read_valid_requests(spark, data_dir, "daily_trend")
    return requests.answer_trends(valid_df, read_stored(spark, data_dir, EXPORTS))


def batch_ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten exporters per week for each ``weekly_ranking`` request."""
    valid_df = _read_valid_requests(spark, data_dir, "weekly_ranking")
    return requests.answer_rankings(valid_df, read_stored(spark, data_dir, EXPORTS))


def batch_weight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average weight per package for each ``average_weight`` request."""
    valid_df = _read_valid_requests(spark, data_dir, "average_weight")
    return requests.answer_weights(valid_df, *read_stored_tables(spark, data_dir))


def invalid_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid requests with their original values and all validation errors."""
    return requests.get_invalid_requests(read_table(spark, data_dir, "range_requests"))


def _read_valid_requests(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    """Return an endpoint's valid requests, quarantining those with a missing or invalid date."""
    requests_df = read_table(spark, data_dir, "range_requests")
    valid_df, invalid_df = requests.split_requests(requests_df, endpoint)
    Warehouse.temporary(spark).publish(f"invalid_{endpoint}_requests", invalid_df)
    return valid_df
