"""Reports with one row per exporter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    min_by,
    struct,
    try_divide,
)

from quayside.functions.calendar import week_number
from quayside.operators import rankings, weights
from quayside.operators.components import connected_components
from quayside.operators.joins import spread_join
from quayside.sources.scratch import frees_scratch, stage

_EXPORTER_COLUMN = "nro_exportador"


def build_scorecard(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Return each exporter's activity, mean FOB, best weekly rank, main code and weight per package."""
    weekly_totals = facts.groupBy(
        week_number("fechaacept").alias("week_no"), _EXPORTER_COLUMN
    ).agg(
        F.sum("fobunitario").alias("total_fob"),
        count("fobunitario").alias("valued_rows"),
        F.min("fechaacept").alias("first_day"),
        F.max("fechaacept").alias("last_day"),
    )
    activity = (
        rankings.rank_weeks(rankings.stage_totals(weekly_totals))
        .groupBy(_EXPORTER_COLUMN)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            try_divide(F.sum("total_fob"), F.sum("valued_rows")).alias("average_fob"),
            count("*").alias("active_weeks"),
            F.min("rank").alias("best_rank"),
        )
    )

    frequency_sort_key = struct(-col("count"), "codigoarancel")
    main_codes = (
        facts.groupBy(_EXPORTER_COLUMN, "codigoarancel")
        .count()
        .groupBy(_EXPORTER_COLUMN)
        .agg(min_by("codigoarancel", frequency_sort_key).alias("main_code"))
    )

    item_totals = weights.item_totals(facts, by=_EXPORTER_COLUMN)
    shipment_totals = (
        item_totals.join(weights.package_totals(packages), "numeroident", "left")
        .groupBy(_EXPORTER_COLUMN)
        .agg(count("*").alias("declarations"), *weights.fanout_sums())
    )

    return (
        activity.join(main_codes, _EXPORTER_COLUMN)
        .join(shipment_totals, _EXPORTER_COLUMN)
        .select(
            _EXPORTER_COLUMN,
            "first_day",
            "last_day",
            "declarations",
            "average_fob",
            "active_weeks",
            "best_rank",
            "main_code",
            weights.weight_ratio(),
        )
    )


@frees_scratch
def product_groups(
    facts: DataFrame, min_rows: int = 3, min_percent: int = 20
) -> DataFrame:
    """Group exporters that are connected, directly or transitively, by shared main tariff codes.

    A main code accounts for at least ``min_rows`` and ``min_percent`` of its exporter's rows.
    Connected components are computed on the code graph, which is far smaller than the exporter
    graph: each exporter only links its few main codes to the lowest of them. A group's id is its
    lowest exporter id.
    """
    known_facts = facts.where("nro_exportador != 0 AND codigoarancel != 0")
    code_counts = known_facts.groupBy(_EXPORTER_COLUMN, "codigoarancel").count()
    exporter_totals = code_counts.groupBy(_EXPORTER_COLUMN).agg(
        F.sum("count").alias("size")
    )
    main_codes = spread_join(code_counts, exporter_totals, [_EXPORTER_COLUMN]).where(
        (col("count") >= min_rows) & (col("count") * 100 >= col("size") * min_percent)
    )
    # min_percent bounds the length of each collected list.
    code_lists = main_codes.groupBy(_EXPORTER_COLUMN).agg(
        collect_list("codigoarancel").alias("codes")
    )
    exporters = exporter_totals.join(code_lists, _EXPORTER_COLUMN, "left").withColumn(
        "node", array_min("codes")
    )
    exporters = stage(exporters).rows

    components = connected_components(
        exporters.selectExpr("node AS a", "explode(codes) AS b")
    )
    exporter_components = stage(
        spread_join(exporters.select(_EXPORTER_COLUMN, "node"), components, ["node"])
    ).rows
    groups = exporter_components.groupBy("component").agg(
        F.min(_EXPORTER_COLUMN).alias("group_id"), count("*").alias("group_size")
    )
    singletons = exporters.where("node IS NULL").selectExpr(
        _EXPORTER_COLUMN, f"{_EXPORTER_COLUMN} AS group_id", "1L AS group_size"
    )
    return (
        spread_join(exporter_components, groups, ["component"])
        .select(*singletons.columns)
        .union(singletons)
    )
