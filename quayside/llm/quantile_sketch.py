"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson et al., VLDB 2019).

A sketch is a table of counts per logarithmic ``bucket``. Sketches merge by adding counts, so the
result does not depend on how the rows were partitioned, and stored sketches merge with new ones.
Values from ``ZERO_THRESHOLD`` to a billion need fewer than 2,000 buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01
ZERO_THRESHOLD = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, skipping nulls. Values up to ``ZERO_THRESHOLD`` count as zero."""
    log_value = log(greatest(col(value_col) / ZERO_THRESHOLD, lit(1.0))) / math.log(
        _BUCKET_GROWTH_FACTOR
    )
    non_null_df = df.where(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, ceil(log_value).alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``size`` and one quantile column per entry in ``probabilities``.

    The quantile for p is the smallest bucket value whose cumulative frequency is at least p.
    """
    window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumns(
        {
            "size": F.sum("count").over(window),
            "reached": F.sum("count").over(window.orderBy("bucket")),
        }
    )
    bucket_value = (
        ZERO_THRESHOLD
        * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
        * (1 - RELATIVE_ERROR)
    )
    estimate = when(col("bucket") > 0, bucket_value).otherwise(0.0)
    return cumulative_df.groupBy(*keys, "size").agg(
        *(
            F.min(when(col("reached") >= probability * col("size"), estimate)).alias(
                name
            )
            for name, probability in probabilities.items()
        )
    )
