"""Estimate expected values (norms) per exporter and tariff code using hierarchical shrinkage.

Most exporter-code pairs have few observations, so a plain mean per pair is noisy. Each estimate is
therefore shrunk toward its parent level, more strongly for smaller groups. The hierarchy is
exporter and code, then code, then tariff chapter, then the global mean.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, try_divide, when, zeroifnull

from quayside.functions.measures import tariff_chapter
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage

EXPORTER_CODE_KEYS = ("nro_exportador", "codigoarancel")

# Weight of the parent-level prior, as a pseudo-count of rows.
_CODE_PRIOR_ROWS = 1
_PAIR_PRIOR_ROWS = 4

# Clip outliers, such as a misplaced decimal point, to within a factor of four of the code's norm.
_MAX_DEVIATION = math.log(4)

# Bound on log values that keeps the exponential finite and positive.
_LOG_LIMIT = 700.0


def fit_norms(
    df: DataFrame, targets: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Return the smoothed mean of each target, with one row per exporter and code in ``df``.

    Targets must be log-transformed, and null in rows excluded from training. A pair with no
    observations falls back to the parent-level estimate, so a norm is null only if its target is
    null in every row. ``extra_aggs`` are additional aggregates to compute per pair.
    """
    df = df.withColumns(dict(targets))
    code_totals = stage(
        df.groupBy("codigoarancel").agg(
            *(F.count(name).alias(f"{name}_rows") for name in targets),
            *(F.sum(name).alias(f"{name}_sum") for name in targets),
        ),
        **{
            name: try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_rows"))
            for name in targets
        },
    )
    # Window partitions are bounded: a chapter has at most one million codes.
    chapter_window = Window.partitionBy(tariff_chapter())

    def estimate_code_norm(name: str) -> Column:
        total = col(f"{name}_sum")
        count = col(f"{name}_rows")
        global_mean = lit(code_totals.figures[name]).cast("double")
        chapter_totals = F.sum(total).over(chapter_window), F.sum(count).over(
            chapter_window
        )
        return _smoothed_mean(
            total, count, _smoothed_mean(*chapter_totals, global_mean)
        ).alias(f"{name}_of_code")

    def estimate_pair_norm(name: str) -> Column:
        code_norm = col(f"{name}_of_code")
        deviation = clamp(col(name) - code_norm, _MAX_DEVIATION)
        offset = _smoothed_mean(
            F.sum(deviation), F.count(name), lit(0.0), _PAIR_PRIOR_ROWS
        )
        return (F.max(code_norm) + offset).alias(name)

    code_norms = stage(
        code_totals.rows.select("codigoarancel", *map(estimate_code_norm, targets))
    )
    joined_df = lookup_join(df, code_norms, ["codigoarancel"])
    return joined_df.groupBy(*EXPORTER_CODE_KEYS).agg(
        *extra_aggs, *map(estimate_pair_norm, targets)
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def safe_exp(log_value: Column) -> Column:
    """Compute the exponential, clamping the input to keep the result finite and positive."""
    return exp(clamp(log_value, _LOG_LIMIT))


def _smoothed_mean(
    total: Column, count: Column, prior: Column, prior_weight: float = _CODE_PRIOR_ROWS
) -> Column:
    return (zeroifnull(total) + prior * prior_weight) / (count + prior_weight)
