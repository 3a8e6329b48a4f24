"""Approximate aggregations using fixed-size sketches, with a single scan and minimal shuffle."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    date_add,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    map_from_entries,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from quayside.functions.calendar import date_literal
from quayside.operators.joins import (
    explode_covering_spans,
    explode_enclosing_spans,
    spread_join,
)
from quayside.operators.ordering import count_below
from quayside.operators.quality import aggregate_per_column
from quayside.operators.requests import RANGE_COLUMNS
from quayside.sources.scratch import stage

# 2**14 HyperLogLog registers take 8 to 16 kB and give a standard error of 0.8 percent.
_REGISTER_BITS = 14
_SKETCH_COLUMNS = ("exporters", "declarations")

# Ranges are grouped into tiles by bucketing their start and end dates at this width. A tile holds
# at most 1024 ranges, which together need about 100 summaries.
_TILE_DAYS = 32

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# A frequent-items sketch with k counters has an error below 3.5 / k of the total row count, so this
# many counters per reportable exporter keep the error below a tenth of the reporting threshold.
_COUNTERS_PER_HEAVY_HITTER = 40


def estimate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column with exact row counts and an approximate distinct count."""

    def build_metrics(name: str) -> list[Column]:
        hashed = when(isnotnull(name), xxhash64(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, _REGISTER_BITS))
        distinct_count = least(estimate, count(name))
        return [
            count("*").alias("total_rows"),
            count(name).alias("non_null"),
            distinct_count.alias("distinct_estimate"),
            try_divide(distinct_count * 100, count("*")).alias("uniqueness_estimate"),
        ]

    return aggregate_per_column(df, columns, build_metrics).where("total_rows > 0")


def estimate_unit_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of positive unit values per tariff code."""
    quantiles = percentile_approx("fobunitario", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        facts.where("fobunitario > 0")
        .groupBy("codigoarancel")
        .agg(count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "codigoarancel", "row_count", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def find_heavy_hitters(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all exporters with at least ``min_share`` of the rows, and none below half of that."""
    max_hitters = math.ceil(1 / min_share)
    top_k = expr(
        f"approx_top_k(nro_exportador, {2 * max_hitters}, {_COUNTERS_PER_HEAVY_HITTER * max_hitters})"
    )
    return (
        facts.agg(count("*").alias("total_rows"), top_k.alias("top"))
        .select(inline("top").alias("nro_exportador", "estimated_rows"), "total_rows")
        .where(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Compute daily row counts and mergeable HyperLogLog sketches of exporters and declarations."""
    return facts.groupBy("fechaacept").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("nro_exportador", _REGISTER_BITS).alias("exporters"),
        hll_sketch_agg("numeroident", _REGISTER_BITS).alias("declarations"),
    )


def estimate_range_counts(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct exporters and declarations for each valid request.

    Only the daily summaries are read. Ranges are mapped to an index of the days that have data, so
    ranges covering the same data are computed once. Days are pre-aggregated into spans, so a range
    of ``n`` days merges about ``log n`` sketches. Similar ranges are processed together, so the
    number of shuffled sketches is bounded by the number of days, regardless of the request count.
    """
    # Safe to collect: there is at most one row per calendar day.
    days = sorted(day for (day,) in summaries.select(unix_date("fechaacept")).collect())

    def to_index_date(date_column: str, offset: int = 0) -> Column:
        day_index = count_below(unix_date(date_column) + offset, days) - offset
        return date_add(date_literal(date.min), day_index)

    requests = requests.withColumns(
        {
            "start_date": to_index_date("start_date"),
            "end_date": to_index_date("end_date", 1),
        }
    )
    summaries = summaries.withColumn("fechaacept", to_index_date("fechaacept"))
    tile = array(*(floor(unix_date(name) / _TILE_DAYS) for name in RANGE_COLUMNS))
    ranges = requests.select(*RANGE_COLUMNS).distinct().withColumn("tile", tile)
    range_spans = stage(explode_covering_spans(ranges)).rows
    spans = explode_enclosing_spans(summaries, "fechaacept")
    spans = spans.join(
        range_spans.select("span").distinct(), "span", "left_semi"
    ).groupBy("span")
    spans = spans.agg(
        struct(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
        ).alias("summary")
    )
    estimates = _merge_sketches_by_tile(range_spans, spans)
    return (
        spread_join(requests, estimates, RANGE_COLUMNS, "left")
        .drop(*RANGE_COLUMNS)
        .fillna(0)
    )


def _merge_sketches_by_tile(range_spans: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge the span summaries of each range, joining each ``summary`` only once per ``tile``."""
    ranges = range_spans.groupBy("tile", *RANGE_COLUMNS).agg(
        sort_array(collect_list("span"))
    )
    ranges = ranges.toDF("tile", *RANGE_COLUMNS, "spans").groupBy("tile")
    ranges = ranges.agg(collect_list(struct(*RANGE_COLUMNS, "spans")).alias("ranges"))
    tile_summaries = (
        range_spans.select("tile", "span").distinct().join(spans.hint("merge"), "span")
    )
    by_span = map_from_entries(collect_list(struct("span", "summary"))).alias("by_span")

    def estimate_range(date_range: Column) -> Column:
        def merge_metric(
            name: str, merge: Callable[[Column, Column], Column]
        ) -> Column:
            partials = transform(
                date_range["spans"], lambda span: col("by_span")[span][name]
            )
            rest = F.slice(partials, 2, size(date_range["spans"]))
            first = col("by_span")[date_range["spans"][0]][name]
            return aggregate(rest, first, lambda acc, x: merge(acc, x))

        return struct(
            *(date_range[name].alias(name) for name in RANGE_COLUMNS),
            merge_metric("row_count", operator.add).alias("row_count"),
            *(
                hll_sketch_estimate(merge_metric(name, hll_union)).alias(
                    f"{name}_estimate"
                )
                for name in _SKETCH_COLUMNS
            ),
        )

    tiles = ranges.join(
        tile_summaries.groupBy("tile").agg(by_span).hint("merge"), "tile"
    )
    return tiles.select(inline(transform("ranges", estimate_range)))
