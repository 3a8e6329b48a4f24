"""Ranks, running totals and exact quantiles for groups that are too large for one task.

A plain window sends a whole group to one task. These operators split each group into range
buckets, process the buckets in parallel, and combine only one summary row per bucket.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    isnan,
    last,
    lit,
    log1p,
    max_by,
    nanvl,
    percentile_approx,
    pmod,
    rint,
    signum,
    struct,
    when,
    zeroifnull,
)

from quayside.operators.joins import lookup_join
from quayside.sources.scratch import Staged, stage

# Approximate number of equal-frequency buckets, and the number of salts used to split a tie.
_NUM_BUCKETS = 256

# Log buckets are about 0.4 percent wide, so even the full range of doubles needs under 400,000.
_BUCKETS_PER_LOG_UNIT = 256


def log_bucket(value: Column | str) -> Column:
    """Map a number to a coarse, order-preserving bucket on a logarithmic scale."""
    return rint(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def count_below(value: Column, sorted_values: Sequence[float]) -> Column:
    """Count the items of a short sorted list below ``value`` by binary search; 0 for null."""
    sorted_array = _array_literal(sorted_values)
    steps = lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def quantile_boundaries(value: Column) -> Column:
    """Return an aggregate of the approximate boundaries of equal-frequency buckets."""
    fractions = expr(
        f"array({', '.join(f'{n / _NUM_BUCKETS}D' for n in range(1, _NUM_BUCKETS))})"
    )
    return percentile_approx(
        nanvl(value.cast("double"), lit(None)), fractions, 4 * _NUM_BUCKETS
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    bucket: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over all preceding rows in each row's group.

    ``sums`` are running totals, 0 for the first row. ``latest`` take the last non-null value.
    ``sort_key`` must be unique within a group, ``bucket`` must be non-decreasing in ``sort_key``,
    and neither they nor the keys may be null. ``df`` is read twice and must be deterministic.
    """
    sums, latest = dict(sums or {}), dict(latest or {})
    df = df.withColumns({"_order": sort_key, "_block": bucket})
    frame = (Window.unboundedPreceding, -1)
    prior_buckets = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    prior_rows = (
        Window.partitionBy(*keys, "_block").orderBy("_order").rowsBetween(*frame)
    )

    summary = df.groupBy(*keys, "_block").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), col("_order"))).alias(name)
            for name, value in latest.items()
        ),
    )
    prefix_aggs = struct(
        *(zeroifnull(F.sum(name).over(prior_buckets)).alias(name) for name in sums),
        *(
            last(name, ignorenulls=True).over(prior_buckets).alias(name)
            for name in latest
        ),
    )
    df = df.join(
        summary.select(*keys, "_block", prefix_aggs.alias("_carried")),
        [*keys, "_block"],
    )

    new_columns = {}
    for name, value in sums.items():
        new_columns[name] = (
            zeroifnull(F.sum(value).over(prior_rows)) + col("_carried")[name]
        )
    for name, value in latest.items():
        last_in_bucket = last(value, ignorenulls=True).over(prior_rows)
        new_columns[name] = coalesce(last_in_bucket, col("_carried")[name])
    return df.withColumns(new_columns).drop("_order", "_block", "_carried")


def with_rank(staged: Staged, keys: Sequence[str], score: Column) -> DataFrame:
    """Add the SQL ``rank`` by descending score: NaN first, nulls last, gaps after ties.

    Each score bucket is ranked independently and offset by the row counts of higher buckets.
    Single-score buckets are salted, so even a tie among most rows is spread across tasks.
    The input must be staged, since floating-point sums can differ when recomputed.
    Staging it with the scores' ``quantile_boundaries`` as the ``cuts`` metric saves a pass.
    """
    columns = staged.rows.columns
    df = staged.rows.withColumns(
        {"_group": struct(*keys), "_value": score.cast("double")}
    )
    boundaries = (
        staged.figures.get("cuts") or df.select(quantile_boundaries(score)).first()[0]
    )
    df = _with_quantile_buckets(df, boundaries).withColumn(
        "_part",
        when(col("_block") % 2 != 0, pmod(F.hash(*columns), _NUM_BUCKETS)).otherwise(0),
    )
    salted_keys = ["_group", "_block", "_part"]
    window = Window.partitionBy("_group").orderBy(desc("_block"))
    offset = zeroifnull(
        F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, -1))
    )
    offsets = (
        df.groupBy(*salted_keys).count().select(*salted_keys, offset.alias("_ahead"))
    )
    rank = col("_ahead") + F.rank().over(
        Window.partitionBy(*salted_keys).orderBy(desc("_value"))
    )
    return df.join(offsets, salted_keys).select(*columns, rank.alias("rank"))


def order_statistics(
    df: DataFrame, keys: Sequence[str], column: str, positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's ``size`` and its exact values at ``positions`` in ascending order.

    Positions are zero-based expressions over the ``size`` column. The first pass counts values per
    log bucket to locate each position; the second sorts only those buckets, split by quantile.
    """
    values = df.select(
        *keys, col(column).alias("_value"), log_bucket(column).alias("_band")
    )
    group_window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, "_band").count()
    histogram = histogram.withColumns(
        {
            "size": F.sum("count").over(group_window),
            "_first": F.sum("count").over(group_window.orderBy("_band")) - col("count"),
        }
    )
    start, count = col("_first"), col("count")
    in_range = {
        name: pos.between(start, start + count - 1) for name, pos in positions.items()
    }
    targets = histogram.where(array_contains(array(*in_range.values()), True)).drop(
        "count"
    )

    candidates = lookup_join(values, stage(targets), [*keys, "_band"])
    bucket_keys = [*keys, "_band"]
    value_counts = candidates.groupBy(*bucket_keys, "size", "_first", "_value").count()
    value_counts = stage(value_counts, cuts=quantile_boundaries(col("_value")))
    value_counts = _with_quantile_buckets(
        value_counts.rows, value_counts.figures["cuts"]
    )
    cumulative = with_preceding_aggregates(
        value_counts, bucket_keys, col("_value"), col("_block"), sums={"_less": count}
    )
    return (
        cumulative.withColumn("_first", start + col("_less"))
        .groupBy(*keys, "size")
        .agg(
            *(
                F.max(when(cond, col("_value"))).alias(name)
                for name, cond in in_range.items()
            )
        )
    )


def _with_quantile_buckets(
    df: DataFrame, quantiles: Sequence[float] | None
) -> DataFrame:
    """Add ``_block``, an order-preserving quantile bucket of ``_value`` that tolerates skew.

    Each odd-numbered bucket holds a single value: null, a quantile or NaN.
    """
    value = col("_value")
    bounds = sorted({*(quantiles or ()), math.inf})
    index = col("_block")
    bucket = (
        when(value.isNull(), -1)
        .when(
            isnan(value) | (get(_array_literal(bounds), index) == value), 2 * index + 1
        )
        .otherwise(2 * index)
    )
    return df.withColumn("_block", count_below(value, bounds)).withColumn(
        "_block", bucket
    )


def _array_literal(values: Sequence[float]) -> Column:
    """Build a constant array with one JVM call instead of one per value."""
    return from_json(lit(json.dumps(list(values))), "array<double>")
