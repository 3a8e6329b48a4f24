"""Cluster exporters by size, product range, unit value and item weight."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from quayside.sources.scratch import stage

FEATURES = ("item_rows", "tariff_codes", "mean_fob", "mean_weight")

# A feature with a standard deviation below this is constant up to floating-point error.
_MIN_STDDEV = 1e-12

Point = list[float]


def build_exporter_features(facts: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each known exporter, clipping negative values and weights to 0."""
    return (
        facts.where("nro_exportador != 0")
        .groupBy("nro_exportador")
        .agg(
            count("*").alias("item_rows"),
            count_distinct("codigoarancel").alias("tariff_codes"),
            expr("avg(greatest(fobunitario, 0))").alias("mean_fob"),
            expr("avg(greatest(pesobrutoitem, 0))").alias("mean_weight"),
        )
    )


def segment_exporters(
    facts: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return exporter features with a ``segment`` from k-means on the standardised log features.

    No segment is empty if there are enough distinct exporters. Segments are numbered in ascending
    order of exporter size.
    """
    log_features = [log1p(name) for name in FEATURES]
    features = stage(
        build_exporter_features(facts),
        means=array(*map(avg, log_features)),
        deviations=array(*map(stddev_pop, log_features)),
    )
    if not features.count:
        return features.rows.withColumn("segment", lit(0))
    feature_stats = zip(
        log_features, features.figures["means"], features.figures["deviations"]
    )
    scaled_features = [
        (log_feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for log_feature, mean, stddev in feature_stats
    ]
    points = features.rows.withColumn("point", array(*scaled_features))

    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(vectors)
    centroids = _fill_empty_segments(
        points, [c.tolist() for c in model.clusterCenters()], num_segments
    )
    return points.withColumn(
        "segment", _find_nearest_centroid(centroids)["segment"]
    ).drop("point")


def _fill_empty_segments(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Reseed each empty k-means cluster at the point farthest from its nearest centroid."""
    while True:
        centroids.sort()
        assignments = points.select(
            "point", _find_nearest_centroid(centroids).alias("nearest")
        )
        used_segments, (max_distance, farthest_point) = assignments.select(
            collect_set("nearest.segment"), F.max(struct("nearest.distance", "point"))
        ).first()
        centroids = [centroids[segment] for segment in sorted(used_segments)]
        if len(centroids) == num_segments or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _find_nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``point``."""

    def build_distance_expr(segment: int, centroid: Point) -> str:
        squared_diffs = (
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"

    return array_min(
        array(*(expr(build_distance_expr(*pair)) for pair in enumerate(centroids)))
    )
