"""Helpers shared by several queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import map_concurrently
from quayside.layouts import LAYOUTS, Layout
from quayside.operators import trends, weights
from quayside.plans.warehouse import (
    DAILY_TREND,
    DAILY_WEIGHT,
    FACTS,
    WEEKLY_RANKING,
    Warehouse,
)
from quayside.sources.dataset import read_archive, read_stored

_VIEW_AMOUNT_COLUMNS = {
    DAILY_TREND: "average_fob",
    WEEKLY_RANKING: "total_fob",
    DAILY_WEIGHT: weights.RATIO_COLUMN,
}


def union_sources(
    spark: SparkSession, build_df: Callable[[Layout], DataFrame]
) -> DataFrame:
    """Build the exports and packages DataFrames concurrently and union them by column name."""
    exports, packages = map_concurrently(spark, build_df, LAYOUTS)
    return exports.unionByName(packages, allowMissingColumns=True)


def restore_files(
    spark: SparkSession, data_dir: str, input_dir: str
) -> dict[str, list[str]]:
    """Restore both sources' archived files as refresh input and return file names by source."""

    def restore_source(layout: Layout) -> tuple[str, list[str]]:
        source = layout.source_name
        return source, read_archive(spark, data_dir, layout).restore(
            f"{input_dir}/{source}"
        )

    return dict(map_concurrently(spark, restore_source, LAYOUTS))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> Warehouse:
    """Create a temporary warehouse seeded with the stored rows of the given sources."""
    warehouse = Warehouse.temporary(spark)
    warehouse.adopt(
        {layout: read_stored(spark, data_dir, layout) for layout in layouts}
    )
    return warehouse


def model_sizes(spark: SparkSession) -> DataFrame:
    """Query the fact table and each view by name for its row count and main measure total."""
    facts = trends.overall_totals(spark.table(FACTS))
    facts = facts.selectExpr(
        f"'{FACTS}' AS model_name", "row_count", "total_fob AS amount"
    )
    views = spark.sql(
        " UNION ALL ".join(
            f"SELECT '{view}' AS model_name, count(*) AS row_count, sum({measure}) AS amount "
            f"FROM {view}"
            for view, measure in _VIEW_AMOUNT_COLUMNS.items()
        )
    )
    return facts.union(views)
