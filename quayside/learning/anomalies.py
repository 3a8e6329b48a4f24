"""Multivariate anomaly scoring of declarations by unit value, item weight and package weight."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    log,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from quayside.learning.norms import EXPORTER_CODE_KEYS, clamp, fit_norms
from quayside.learning.package_counts import build_shipment_features
from quayside.operators.joins import lookup_join, spread_join
from quayside.sources.scratch import stage

ANOMALY_FEATURES = ("unit_value", "item_weight", "weight_per_package")

# Log-scale bounds for covariance estimation. Clipping stops outliers from inflating the variance,
# and the floor stops differences of a few percent from scoring high in low-variance data.
_MAX_USUAL_DEVIATION = 2.0
_MIN_SPREAD = 0.05

# Deviation-based scores are capped at this value. Invalid values always score above it.
_INVALID_VALUE_SCORE = 1000.0


def compute_anomaly_scores(facts_df: DataFrame, packages_df: DataFrame) -> DataFrame:
    """Return one row per declaration with its ``anomaly_score`` and explanatory columns.

    Each feature is a log-scale deviation from the expected value for the exporter and product.
    ``<feature>_z`` is its z-score, or null if the declaration has no positive value for it. The
    score is the Mahalanobis distance over the three features, so deviations that follow the usual
    correlations score lower than those that do not. Typical declarations score about 1.5, even
    when ``aspects_judged`` (the non-null feature count) is below three. With none, it is null.

    ``impossible_rows`` counts item and package rows with a negative value, weight or count. A
    declaration with any such rows scores above all purely statistical outliers and has
    ``main_reason`` set to ``impossible_value``. Otherwise, ``main_reason`` is the feature with the
    largest absolute z-score.
    """
    declarations_df = stage(_with_item_deviations(facts_df, packages_df)).rows
    log_weight_per_package = log("weight") - log("actual_packages")
    norms_df = fit_norms(declarations_df, {"usual_packing": log_weight_per_package})
    deviations = spread_join(declarations_df, norms_df, EXPORTER_CODE_KEYS).withColumn(
        "weight_per_package", log_weight_per_package - col("usual_packing")
    )

    clipped = [clamp(col(name), _MAX_USUAL_DEVIATION) for name in ANOMALY_FEATURES]
    index_pairs = list(combinations_with_replacement(range(len(ANOMALY_FEATURES)), 2))
    deviations = stage(
        deviations.select(
            "numeroident", *EXPORTER_CODE_KEYS, *ANOMALY_FEATURES, "impossible_rows"
        ),
        **{
            f"moment_{i}_{j}": avg(zeroifnull(clipped[i] * clipped[j]))
            for i, j in index_pairs
        },
    )
    covariance = np.zeros((len(ANOMALY_FEATURES), len(ANOMALY_FEATURES)))
    for i, j in index_pairs:
        covariance[i, j] = covariance[j, i] = (
            deviations.figures[f"moment_{i}_{j}"] or 0.0
        )
    return _score_deviations(
        deviations.rows, covariance + np.eye(len(ANOMALY_FEATURES)) * _MIN_SPREAD**2
    )


def _with_item_deviations(facts_df: DataFrame, packages_df: DataFrame) -> DataFrame:
    """Extend ``build_shipment_features`` with the largest unit value and item weight deviations."""
    log_features = {
        "unit_value": log("fobunitario"),
        "item_weight": log("pesobrutoitem"),
    }
    items_df = lookup_join(
        facts_df, stage(fit_norms(facts_df, log_features)), EXPORTER_CODE_KEYS
    )

    def get_extreme_deviation(name: str) -> Column:
        deviation = log_features[name] - col(name)
        low, high = F.min(deviation), F.max(deviation)
        # The expected extreme grows with the item count, so scale it down to compensate.
        size_correction = sqrt(1 + log(count(deviation)))
        return (when(high >= -low, high).otherwise(low) / size_correction).alias(name)

    negative_count = expr("count_if(fobunitario < 0 OR pesobrutoitem < 0)").alias(
        "negative_items"
    )
    negative_packages_df = (
        packages_df.where("cantidadbulto < 0").groupBy("numeroident").count()
    )
    return (
        build_shipment_features(
            items_df,
            packages_df,
            negative_count,
            *map(get_extreme_deviation, log_features),
        )
        .join(negative_packages_df, "numeroident", "left")
        .withColumn("impossible_rows", col("negative_items") + zeroifnull("count"))
    )


def _score_deviations(deviations_df: DataFrame, covariance: np.ndarray) -> DataFrame:
    stddevs = np.sqrt(np.diag(covariance))
    z_scores = {
        name: col(name) / float(stddev)
        for name, stddev in zip(ANOMALY_FEATURES, stddevs)
    }
    max_abs_z = greatest(*map(F.abs, z_scores.values()))
    reason = coalesce(
        *(when(F.abs(z) == max_abs_z, name) for name, z in z_scores.items())
    )
    # A subset's distance is null if any of its features is null. Subsets are ordered largest
    # first, so coalesce picks the distance over all non-null features.
    indices = range(len(ANOMALY_FEATURES))
    subsets = (
        subset
        for size in reversed(indices)
        for subset in combinations(indices, size + 1)
    )
    distance = coalesce(
        *(_mahalanobis_distance(list(subset), covariance) for subset in subsets)
    )
    outlier_score = clamp(col("length"), _INVALID_VALUE_SCORE)
    invalid_count = col("impossible_rows")
    invalid_score = (
        _INVALID_VALUE_SCORE + log1p(invalid_count) + zeroifnull(outlier_score)
    )
    return deviations_df.withColumn("length", distance).select(
        "numeroident",
        *EXPORTER_CODE_KEYS,
        *(z.alias(f"{name}_z") for name, z in z_scores.items()),
        sum(isnotnull(name).cast("int") for name in ANOMALY_FEATURES).alias(
            "aspects_judged"
        ),
        invalid_count,
        when(invalid_count > 0, invalid_score)
        .otherwise(outlier_score)
        .alias("anomaly_score"),
        when(invalid_count > 0, "impossible_value")
        .otherwise(reason)
        .alias("main_reason"),
    )


def _mahalanobis_distance(indices: list[int], covariance: np.ndarray) -> Column:
    """Compute the Mahalanobis distance of a feature subset, rescaled to the full feature count."""
    whitening = np.linalg.inv(np.linalg.cholesky(covariance[np.ix_(indices, indices)]))
    whitened_features = (
        sum(
            col(ANOMALY_FEATURES[index]) * float(weight)
            for index, weight in zip(indices, row)
        )
        for row in whitening
    )
    return sqrt(
        sum(x**2 for x in whitened_features) * (len(ANOMALY_FEATURES) / len(indices))
    )
