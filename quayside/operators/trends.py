"""Daily trends in the mean unit FOB value.

Rows are aggregated by day before windowing, so a window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    lag,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from quayside.functions.calendar import as_date, date_literal, day_label
from quayside.functions.measures import percent_change, nan_to_null
from quayside.operators.facts import filter_by_acceptance_date
from quayside.operators.ordering import order_statistics

TREND_COLUMNS = ("period", "average_fob", "change_from_previous")

# Percent changes below this tolerance are treated as floating-point error between equal means.
_CHANGE_EPSILON = 1e-7

_LOOKBACK_DAYS = 31


def daily_totals(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``valued_rows`` (non-null values) and ``total_fob`` per day.

    The totals are additive across batches.
    """
    return facts.groupBy(*by, "fechaacept").agg(
        count("*").alias("row_count"),
        count("fobunitario").alias("valued_rows"),
        F.sum("fobunitario").alias("total_fob"),
    )


def with_trend(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each day's mean and its percent change from the previous day with data."""
    mean = nan_to_null(try_divide("total_fob", "valued_rows"))
    previous_mean = lag(mean).over(Window.partitionBy(*by).orderBy("fechaacept"))
    return totals.withColumns(
        {
            "period": day_label("fechaacept"),
            "average_fob": mean,
            "change_from_previous": percent_change(mean, previous_mean),
        }
    )


def daily_trend(facts: DataFrame) -> DataFrame:
    """Return the trend over all days with data, sharing a scan with ``overall_totals``."""
    return with_trend(daily_totals(facts).where("row_count > 0")).select(*TREND_COLUMNS)


def overall_totals(facts: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``total_fob`` across all days.

    Like ``daily_trend``, this uses all three ``daily_totals`` aggregates. A query combining the two
    therefore has identical subplans, so Spark scans and aggregates the facts only once.
    """
    return daily_totals(facts).agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        expr("sum(total_fob) FILTER (WHERE valued_rows > 0)").alias("total_fob"),
    )


def daily_trend_between(
    facts: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Return the ``daily_trend`` rows from ``start`` to ``end`` inclusive.

    The first percent change needs the last day with data before the range. Older history is
    scanned only if the month before the range is empty.
    """
    day, start = col("fechaacept"), as_date(start)
    first_day = date_literal(start)

    def find_previous_day(earliest: date | Column) -> date | None:
        return (
            filter_by_acceptance_date(facts, earliest, first_day - 1)
            .select(F.max(day))
            .first()[0]
        )

    scan_start = (
        find_previous_day(first_day - _LOOKBACK_DAYS)
        or find_previous_day(date.min)
        or start
    )
    trend = with_trend(
        daily_totals(filter_by_acceptance_date(facts, scan_start, as_date(end)))
    )
    return trend.where(day >= first_day).select(*TREND_COLUMNS)


def exporter_trends(facts: DataFrame) -> DataFrame:
    """Return the daily trend per exporter, relative to that exporter's previous active day."""
    by = ["nro_exportador"]
    change = col("change_from_previous")
    change = when(F.abs(change) < _CHANGE_EPSILON, 0.0).otherwise(change)
    return with_trend(daily_totals(facts, by), by).select(
        *by, "period", "row_count", "average_fob", change.alias("change_from_previous")
    )


def moving_averages(facts: DataFrame) -> DataFrame:
    """Compute daily means and trailing averages over 7 and 28 calendar days per tariff code."""
    window = Window.partitionBy("codigoarancel").orderBy("day_number")
    window_7d = window.rangeBetween(-6, 0)
    window_28d = window.rangeBetween(-27, 0)
    total = F.sum("total_fob")
    value_count = F.sum("valued_rows")
    totals = daily_totals(facts, ["codigoarancel"])
    return totals.withColumn("day_number", unix_date("fechaacept")).select(
        "codigoarancel",
        "fechaacept",
        try_divide("total_fob", "valued_rows").alias("average_fob"),
        try_divide(total.over(window_7d), value_count.over(window_7d)).alias(
            "average_7d"
        ),
        try_divide(total.over(window_28d), value_count.over(window_28d)).alias(
            "average_28d"
        ),
        F.sum("row_count").over(window_28d).alias("rows_28d"),
    )


def daily_distribution(facts: DataFrame) -> DataFrame:
    """Compute the daily mean along with statistics more robust to imputed zeros and outliers.

    The robust statistics use only positive values. The median and 95th percentile are exact and
    linearly interpolated.
    """
    value = expr("if(fobunitario > 0, fobunitario, NULL)")
    weight = expr("if(fobunitario > 0 AND pesobrutoitem > 0, pesobrutoitem, NULL)")
    means = facts.groupBy("fechaacept").agg(
        count("*").alias("row_count"),
        avg("fobunitario").alias("average_fob"),
        count(value).alias("positive_rows"),
        avg(value).alias("positive_average"),
        (F.sum(value * weight) / F.sum(weight)).alias("weighted_average"),
    )

    last_index = col("size") - 1
    positions = {"median_fob": last_index * 0.5, "p95_fob": last_index * 0.95}
    indices = {f"{name}_below": floor(position) for name, position in positions.items()}
    indices |= {f"{name}_above": ceil(position) for name, position in positions.items()}
    bounds = order_statistics(
        facts.where("fobunitario > 0"), ["fechaacept"], "fobunitario", indices
    )

    def interpolate(name: str) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        return (lower + (upper - lower) * (positions[name] % 1)).alias(name)

    quantiles = bounds.select("fechaacept", *map(interpolate, positions))
    return means.join(quantiles, "fechaacept", "left")
