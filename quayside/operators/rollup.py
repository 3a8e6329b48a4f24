"""Roll up exports by month and tariff code, with subtotals and exact distinct counts.

A plain rollup with two distinct counts would shuffle fifteen copies of every row. Instead, every
metric is first made additive per (month, code) cell, and only the cells are rolled up. Within each
subtotal, a declaration or exporter is counted only in the first cell where it appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    lag,
    lit,
    posexplode,
    struct,
    trunc,
    when,
    year,
)

from quayside.functions.measures import tariff_chapter

# Ordered from finest to coarsest.
GRAINS = ("code", "chapter", "month", "year", "total")

_CELL_KEYS = ("month", "codigoarancel")
_METRIC_COLUMNS = (
    "item_rows",
    "declarations",
    "exporters",
    "total_fob",
    "total_weight",
)


def monthly_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per ``grain``, ``period`` and ``tariff`` present in the data."""
    df = facts.withColumn("month", trunc("fechaacept", "month"))
    cells = df.groupBy(*_CELL_KEYS).agg(
        lit(GRAINS.index("total")).alias("counts_up_to"),
        count("*").alias("item_rows"),
        F.sum("fobunitario").alias("total_fob"),
        F.sum("pesobrutoitem").alias("total_weight"),
    )
    for name, id_column in {
        "declarations": "numeroident",
        "exporters": "nro_exportador",
    }.items():
        distinct_counts = _count_first_occurrences(df, id_column).withColumnRenamed(
            "count", name
        )
        cells = cells.unionByName(distinct_counts, allowMissingColumns=True)

    month = date_format("month", "yyyy-MM")
    all_label = lit("all")
    labels = {
        "code": (month, col("codigoarancel").cast("string")),
        "chapter": (month, tariff_chapter().cast("string")),
        "month": (month, all_label),
        "year": (date_format("month", "yyyy"), all_label),
        "total": (all_label, all_label),
    }
    grouping_sets = [
        struct(
            lit(grain).alias("grain"), period.alias("period"), tariff.alias("tariff")
        )
        for grain, (period, tariff) in zip(GRAINS, map(labels.get, GRAINS))
    ]
    return (
        cells.select("*", posexplode(array(grouping_sets)).alias("level", "group"))
        .where("level <= counts_up_to")
        .groupBy("group.grain", "group.period", "group.tariff")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )


def _count_first_occurrences(df: DataFrame, id_column: str) -> DataFrame:
    """Count distinct ids per cell, by the coarsest grain at which it is their first occurrence.

    Rows are deduplicated to one per id and cell, which bounds the size of each window partition.
    """
    window = Window.partitionBy(id_column).orderBy(*_CELL_KEYS)
    month = col("month")
    previous_month = lag("month").over(window)
    coarsest_grain = (
        when(previous_month.isNull(), GRAINS.index("total"))
        .when(year(previous_month) != year(month), GRAINS.index("year"))
        .when(previous_month != month, GRAINS.index("month"))
        .when(
            lag(tariff_chapter()).over(window) != tariff_chapter(),
            GRAINS.index("chapter"),
        )
        .otherwise(GRAINS.index("code"))
    )
    cells = (
        df.select(id_column, *_CELL_KEYS)
        .distinct()
        .withColumn("counts_up_to", coarsest_grain)
    )
    return cells.groupBy(*_CELL_KEYS, "counts_up_to").count()
