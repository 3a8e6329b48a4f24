"""Summaries and consistency checks with one row per declaration.

Item and package rows are each aggregated to one row per declaration before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    nullifzero,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.layouts import EXPORTS
from quayside.operators.curation import MONTH_COLUMNS, with_month
from quayside.operators.joins import lookup_join
from quayside.operators.weights import package_totals
from quayside.sources.scratch import stage

# Declaration-level columns, which should be identical across all rows of a declaration.
HEADER_COLUMNS = ("fechaacept", "nro_exportador", "pesobrutototal")

_SAMPLE_BUCKET_BITS = 12


def summarise(exports: DataFrame, packages: DataFrame) -> DataFrame:
    """Return each declaration's date, exporter and totals. Exporter 0 and code 0 mean unknown."""
    item_totals = exports.groupBy("numeroident").agg(
        F.min("fechaacept").alias("fechaacept"),
        zeroifnull(F.min(nullifzero("nro_exportador"))).alias("nro_exportador"),
        count("*").alias("item_rows"),
        count_distinct(nullifzero("codigoarancel")).alias("tariff_codes"),
        F.sum("fobunitario").alias("total_fob"),
        F.sum("pesobrutoitem").alias("item_weight"),
    )
    joined_df = item_totals.join(
        package_totals(packages), "numeroident", "left"
    ).fillna(0, "package_rows")
    return joined_df.withColumn(
        "weight_per_package", try_divide("item_weight", "packages")
    )


def reconcile(exports: DataFrame, packages: DataFrame) -> DataFrame:
    """Find declarations that are missing from one table or whose dates differ between the two."""
    items_df = exports.selectExpr(
        "numeroident", "fechaacept", "pesobrutoitem", "true AS is_item"
    )
    packages_df = packages.selectExpr(
        "numeroident", "fechaacept", "cantidadbulto", "false AS is_item"
    )
    daily_totals = (
        items_df.unionByName(packages_df, allowMissingColumns=True)
        .groupBy("numeroident", "fechaacept")
        .agg(
            count_if("is_item").alias("export_rows"),
            count_if(~col("is_item")).alias("package_rows"),
            F.sum("pesobrutoitem").alias("item_weight"),
            F.sum("cantidadbulto").alias("packages"),
        )
    )
    metric_columns = ["export_rows", "package_rows", "item_weight", "packages"]
    declarations = daily_totals.groupBy("numeroident").agg(
        expr("any(export_rows = 0 OR package_rows = 0)").alias("one_sided_day"),
        *(F.sum(name).alias(name) for name in metric_columns),
    )
    mismatch_reason = (
        when(col("package_rows") == 0, "no_packages")
        .when(col("export_rows") == 0, "no_exports")
        .otherwise("dates_differ")
    )
    mismatched_df = declarations.where("one_sided_day")
    return mismatched_df.select(
        "numeroident", mismatch_reason.alias("problem"), *metric_columns
    )


def classify_duplicate_ids(exports: DataFrame) -> DataFrame:
    """Classify each duplicate id as conflicting headers, exact duplicate rows or multiple items."""
    header_counts = (
        exports.groupBy(*EXPORTS.columns)
        .count()
        .groupBy("numeroident", *HEADER_COLUMNS)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )
    declarations = header_counts.groupBy("numeroident").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count("*").alias("headers"),
    )
    cause = (
        when(col("headers") > 1, "conflict")
        .when(col("distinct_rows") < col("row_count"), "repeated_rows")
        .otherwise("several_items")
    )
    return declarations.where("row_count > 1").withColumn("cause", cause)


def find_weight_mismatches(exports: DataFrame, tolerance_percent: int = 1) -> DataFrame:
    """Find declarations whose summed item and declared gross weights differ beyond the tolerance.

    Weights are compared as whole hundredths of a kilogram, so a difference exactly at the limit
    passes. A declared weight of 0 means unknown and is never reported.
    """
    weights = exports.groupBy("numeroident").agg(
        count("*").alias("item_rows"),
        expr("rint(round(max(pesobrutototal), 2) * 100)").alias("declared"),
        # Round to eight decimals first to remove floating-point summation error near rounding ties.
        expr("rint(round(round(sum(pesobrutoitem), 8), 2) * 100)").alias("items"),
    )
    declared_weight = col("declared")
    weight_diff = col("items") - col("declared")
    return weights.where(
        (declared_weight > 0)
        & (F.abs(weight_diff) * 100 > declared_weight * tolerance_percent)
    ).select(
        "numeroident",
        "item_rows",
        (declared_weight / 100).alias("declared_weight"),
        (col("items") / 100).alias("item_weight"),
        (weight_diff / 100).alias("gap"),
    )


def monthly_sample(exports: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in`` of each month's declarations, rounded up.

    The declarations with the lowest id hashes in each month are selected, so the sample does not
    depend on row order. Only the hash buckets that contain sampled declarations are sorted.
    """
    declarations = exports.groupBy("numeroident").agg(
        F.min("fechaacept").alias("fechaacept"), count("*").alias("item_rows")
    )
    id_hash = xxhash64(lit(seed), "numeroident")
    bucketed_df = with_month(stage(declarations).rows).withColumn(
        "block", shiftright(id_hash, 64 - _SAMPLE_BUCKET_BITS)
    )

    month_window = Window.partitionBy(*MONTH_COLUMNS)
    bucket_keys = [*MONTH_COLUMNS, "block"]
    bucket_counts = bucketed_df.groupBy(*bucket_keys).count()
    bucket_counts = bucket_counts.select(
        *bucket_keys,
        F.sum("count").over(month_window).alias("month_declarations"),
        (F.sum("count").over(month_window.orderBy("block")) - col("count")).alias(
            "ahead"
        ),
    )
    in_sample = col("ahead") * one_in < col("month_declarations")
    candidates = lookup_join(
        bucketed_df, stage(bucket_counts.where(in_sample)), bucket_keys
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(id_hash, "numeroident")
    )
    return (
        candidates.withColumn("ahead", col("ahead") + rank_in_bucket - 1)
        .where(in_sample)
        .select("numeroident", *MONTH_COLUMNS, "month_declarations", "item_rows")
    )
