"""Gross weight per package.

The published ratio is defined over the many-to-many join of a declaration's item and package rows.
This fan-out is never materialised: for ``n`` items with total weight ``w`` and ``m`` package rows
with ``q`` packages in total, the joined rows sum to a weight of ``w * m`` and ``q * n`` packages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide

from quayside.functions.calendar import as_date
from quayside.functions.measures import nan_to_null
from quayside.operators.facts import filter_by_acceptance_date
from quayside.operators.joins import prefilter_by_key_range

RATIO_COLUMN = "average_weight_per_bulto"


def item_totals(facts: DataFrame, by: str = "fechaacept") -> DataFrame:
    """Compute ``item_rows`` and ``item_weight``, grouped by declaration and the ``by`` column."""
    return facts.groupBy("numeroident", by).agg(
        count("*").alias("item_rows"), F.sum("pesobrutoitem").alias("item_weight")
    )


def package_totals(packages: DataFrame) -> DataFrame:
    """Compute ``package_rows`` and ``packages`` per declaration, across all dates."""
    return packages.groupBy("numeroident").agg(
        count("*").alias("package_rows"), F.sum("cantidadbulto").alias("packages")
    )


def fanout_sums() -> list[Column]:
    """Return aggregates that derive the many-to-many join's sums from item and package totals."""
    return [
        expr("sum(CAST(item_rows AS DECIMAL(19)) * package_rows)").alias("pairs"),
        expr("sum(item_weight * package_rows)").alias("total_weight"),
        expr("sum(packages * item_rows)").alias("total_packages"),
    ]


def weight_ratio() -> Column:
    """Return ``total_weight`` divided by ``total_packages``, or null if there are no packages."""
    return nan_to_null(try_divide("total_weight", "total_packages")).alias(RATIO_COLUMN)


def daily_weight_totals(
    facts: DataFrame, packages: DataFrame, fanout: bool = True
) -> DataFrame:
    """Compute weight, package count and their ratio per acceptance date for items with packages.

    With ``fanout=False``, each row is counted once instead of once per item-package pair.
    """
    plain_sums = [
        F.sum("item_weight").alias("total_weight"),
        F.sum("packages").alias("total_packages"),
    ]
    return (
        item_totals(facts)
        .join(package_totals(packages), "numeroident")
        .groupBy(col("fechaacept").alias("fecha_aceptacion"))
        .agg(*(fanout_sums() if fanout else plain_sums))
        .select("fecha_aceptacion", "total_weight", "total_packages", weight_ratio())
    )


def daily_weight(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Return the published weight-per-package ratio for each acceptance date."""
    return daily_weight_totals(facts, packages).select(RATIO_COLUMN, "fecha_aceptacion")


def average_weight_between(
    facts: DataFrame,
    packages: DataFrame,
    start: date | str,
    end: date | str,
    fanout: bool = True,
) -> DataFrame:
    """Return one row with the unweighted mean of the range's daily ratios (null if it has none)."""
    facts_in_range = filter_by_acceptance_date(facts, as_date(start), as_date(end))
    # Ids are issued in order, so this drops most packages from other periods before the shuffle.
    packages = prefilter_by_key_range(packages, facts_in_range, "numeroident")
    return daily_weight_totals(facts_in_range, packages, fanout).agg(
        nan_to_null(avg(RATIO_COLUMN)).alias(RATIO_COLUMN)
    )
