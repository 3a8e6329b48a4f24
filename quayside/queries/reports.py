"""Published reports and related analytical queries over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import EXPORTS, LAYOUTS
from quayside.operators import exporters, rankings, rollup, tariffs, trends, weights
from quayside.queries.shared import model_sizes, create_seeded_warehouse
from quayside.sources.dataset import read_stored, read_stored_tables

START = date(2025, 4, 1)
END = date(2025, 4, 30)


def daily_fob_trend(
    spark: SparkSession, data_dir: str, start: date | str = START, end: date | str = END
) -> DataFrame:
    """Each day's mean unit FOB value and its percent change, over a date range."""
    return trends.daily_trend_between(read_stored(spark, data_dir, EXPORTS), start, end)


def weekly_exporter_ranking(
    spark: SparkSession, data_dir: str, start: date | str = START, end: date | str = END
) -> DataFrame:
    """Rank all exporters by total unit FOB value for each week that overlaps a date range."""
    return rankings.weekly_ranking_between(
        read_stored(spark, data_dir, EXPORTS), start, end
    )


def average_weight_per_package(
    spark: SparkSession, data_dir: str, start: date | str = START, end: date | str = END
) -> DataFrame:
    """Average the daily weight per package over a date range."""
    return weights.average_weight_between(
        *read_stored_tables(spark, data_dir), start, end
    )


def average_weight_no_fanout(
    spark: SparkSession, data_dir: str, start: date | str = START, end: date | str = END
) -> DataFrame:
    """Average the daily weight per package over a date range, without join fan-out."""
    return weights.average_weight_between(
        *read_stored_tables(spark, data_dir), start, end, fanout=False
    )


def daily_weight_per_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily weight per package over all item-package pairs in each declaration."""
    return weights.daily_weight(*read_stored_tables(spark, data_dir))


def daily_weight_no_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily weight per package, counting each item and package row once."""
    return weights.daily_weight_totals(
        *read_stored_tables(spark, data_dir), fanout=False
    )


def build_analytical_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and three views, then query each by name for its row count and sum."""
    create_seeded_warehouse(spark, data_dir, *LAYOUTS).build_models()
    return model_sizes(spark)


def weekly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rankings with each exporter's change in rank."""
    return rankings.rank_movement(read_stored(spark, data_dir, EXPORTS))


def exporter_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily FOB trend for each exporter."""
    return trends.exporter_trends(read_stored(spark, data_dir, EXPORTS))


def tariff_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one- and four-week moving averages of each tariff code's daily mean unit value."""
    return trends.moving_averages(read_stored(spark, data_dir, EXPORTS))


def daily_fob_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean, weighted mean, median and 95th percentile of unit values."""
    return trends.daily_distribution(read_stored(spark, data_dir, EXPORTS))


def top_exporters_per_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three exporters and their shares for each month and tariff code."""
    return rankings.top_exporters_by_tariff(read_stored(spark, data_dir, EXPORTS))


def monthly_tariff_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exports by month and tariff code, with subtotals by chapter, month and year."""
    return rollup.monthly_rollup(read_stored(spark, data_dir, EXPORTS))


def tariff_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price trends per tariff code so that changes in product mix do not affect them."""
    return tariffs.price_trends(read_stored(spark, data_dir, EXPORTS))


def clipped_reference_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reference unit value per tariff code, removing outliers until convergence."""
    return tariffs.clipped_values(read_stored(spark, data_dir, EXPORTS))


def exporter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exporter's activity, mean value, best weekly rank and weight per package."""
    return exporters.build_scorecard(*read_stored_tables(spark, data_dir))


def exporter_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peer groups of exporters connected by their main tariff codes."""
    return exporters.product_groups(read_stored(spark, data_dir, EXPORTS))
