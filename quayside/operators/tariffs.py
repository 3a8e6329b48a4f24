"""Outliers, price trends and reference prices per tariff code."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    regr_slope,
    sqrt,
    unix_date,
    when,
)

from quayside.operators.joins import lookup_join
from quayside.operators.ordering import order_statistics
from quayside.sources.scratch import frees_scratch, stage

# Differences between log values below this tolerance are treated as floating-point error.
_EPSILON = 1e-9

# Sigma clipping restages its input once it needs less than this fraction of the values it scans.
_REWRITE_BELOW_SHARE = 0.1


def filter_priced_rows(facts: DataFrame) -> DataFrame:
    """Return the rows with a known tariff code and a positive unit value."""
    return facts.where("fobunitario > 0 AND codigoarancel != 0")


def find_outliers(facts: DataFrame, factor: float = 8, min_rows: int = 10) -> DataFrame:
    """Return rows whose value is over ``factor`` times above or below their code's exact median.

    Even-sized groups use the lower median. Codes with fewer than ``min_rows`` rows are skipped.
    """
    priced = filter_priced_rows(facts)
    median_index = {"median_fob": expr("(size - 1) div 2")}
    medians = order_statistics(priced, ["codigoarancel"], "fobunitario", median_index)
    medians = stage(medians.where(col("size") >= min_rows).drop("size"))
    value = col("fobunitario")
    median = col("median_fob")
    direction = when(value > median * factor, "high").when(
        value * factor < median, "low"
    )
    return (
        lookup_join(priced, medians, ["codigoarancel"])
        .select(
            "fechaacept",
            "numeroident",
            "nro_exportador",
            "codigoarancel",
            value,
            median,
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )


def price_trends(facts: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit the least-squares slope of log unit value per tariff code, scaled to a 365-day year."""
    log_value = log("fobunitario")
    fits = (
        filter_priced_rows(facts)
        .groupBy("codigoarancel")
        .agg(
            F.count("*").alias("row_count"),
            (regr_slope(log_value, unix_date("fechaacept")) * 365).alias("slope"),
            exp(avg(log_value)).alias("central_fob"),
            (F.min("fechaacept") < F.max("fechaacept")).alias("several_days"),
        )
    )
    slope = when(F.abs("slope") < _EPSILON, 0.0).otherwise(col("slope"))
    return fits.where(col("several_days") & (col("row_count") >= min_rows)).select(
        "codigoarancel", "row_count", slope.alias("yearly_slope"), "central_fob"
    )


@frees_scratch
def clipped_values(facts: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute the geometric mean unit value per tariff code after iterative sigma clipping.

    Each iteration drops log values more than ``deviations`` standard deviations from the mean of
    the current inliers. Inliers always form an interval, so the state is one row per code, and each
    iteration is a single aggregation over the value counts of the codes that have not converged.
    """
    if deviations < 1:
        raise ValueError("clipping at under one deviation could discard every value")
    threshold = col("deviation") * deviations + _EPSILON

    def is_within_threshold(column: str) -> Column:
        return F.abs(log(column) - col("mean")) <= threshold

    has_converged = is_within_threshold("low_fob") & is_within_threshold("high_fob")
    is_inlier = expr("fobunitario BETWEEN low_fob AND high_fob") & is_within_threshold(
        "fobunitario"
    )
    remaining_count = F.sum(when(~has_converged, col("distinct_values")))

    value_counts = stage(
        filter_priced_rows(facts).groupBy("codigoarancel", "fobunitario").count()
    )
    initial_stats = value_counts.rows.groupBy("codigoarancel").agg(
        F.sum("count").alias("row_count"), avg(log("fobunitario")).alias("mean")
    )
    inliers = lookup_join(value_counts.rows, stage(initial_stats), ["codigoarancel"])
    results = []
    for iteration in itertools.count():
        state = stage(_compute_inlier_stats(inliers), remaining=remaining_count)
        results.append(
            state.rows.where(has_converged).withColumn("rounds", lit(iteration))
        )
        if not state.figures["remaining"]:
            break
        unconverged = state.where(~has_converged)
        if state.figures["remaining"] < value_counts.count * _REWRITE_BELOW_SHARE:
            value_counts = stage(
                lookup_join(
                    value_counts.rows, unconverged, ["codigoarancel"], "left_semi"
                )
            )
        inliers = lookup_join(value_counts.rows, unconverged, ["codigoarancel"]).where(
            is_inlier
        )
    return reduce(DataFrame.unionByName, results).select(
        "codigoarancel",
        "row_count",
        "kept_rows",
        "rounds",
        exp("mean").alias("reference_fob"),
        "low_fob",
        "high_fob",
    )


def _compute_inlier_stats(inliers: DataFrame) -> DataFrame:
    """Compute per-code moments around the previous mean to avoid cancellation in the variance."""
    residual = log("fobunitario") - col("mean")
    count = col("count")
    mean_delta = F.sum(residual * count) / F.sum(count)
    variance = (
        F.sum(residual * residual * count) / F.sum(count) - mean_delta * mean_delta
    )
    return inliers.groupBy("codigoarancel", "row_count").agg(
        F.sum(count).alias("kept_rows"),
        F.count("*").alias("distinct_values"),
        (F.max("mean") + mean_delta).alias("mean"),
        sqrt(greatest(variance, lit(0.0))).alias("deviation"),
        F.min("fobunitario").alias("low_fob"),
        F.max("fobunitario").alias("high_fob"),
    )
