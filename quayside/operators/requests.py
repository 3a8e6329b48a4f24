"""Process date-range requests in batch.

Facts are aggregated once by day or week, and the requests are then joined to those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, when, zeroifnull

from quayside.functions.calendar import week_number, week_start
from quayside.functions.parsing import parse_iso_date
from quayside.operators import rankings, trends, weights
from quayside.operators.joins import join_days_in_range, spread_join

RANGE_COLUMNS = ("start_date", "end_date")
ENDPOINTS = ("daily_trend", "weekly_ranking", "average_weight")


def split_requests(
    requests: DataFrame, endpoint: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid and invalid DataFrames, optionally filtering by ``endpoint``.

    A request is valid if both dates parse. Valid rows have ``request_id`` and typed dates;
    invalid rows keep their original columns plus a ``reason``.
    """
    if endpoint is not None:
        requests = requests.where(col("endpoint") == endpoint)
    dates = (parse_iso_date(col(name)).alias(name) for name in RANGE_COLUMNS)
    return requests.select("request_id", *dates).dropna(
        subset=RANGE_COLUMNS
    ), _filter_invalid(requests)


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that none of the ``ENDPOINTS`` accepts, with a ``reason`` column added.

    ``reason`` is a comma-separated list of the applicable errors: ``unknown_endpoint``,
    ``bad_start_date`` and ``bad_end_date``.
    """
    is_known_endpoint = col("endpoint").isin(*ENDPOINTS).eqNullSafe(True)
    return _filter_invalid(requests, when(~is_known_endpoint, "unknown_endpoint"))


def answer_trends(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the daily trend over each valid request's date range."""
    daily_trend = trends.with_trend(trends.daily_totals(facts)).select(
        "fechaacept", *trends.TREND_COLUMNS
    )
    results = join_days_in_range(requests, daily_trend, "fechaacept")
    return results.select("request_id", *trends.TREND_COLUMNS)


def answer_rankings(
    requests: DataFrame, facts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top exporters for every week that overlaps each valid request's date range."""
    weekly_totals = facts.groupBy(
        week_start("fechaacept").alias("first_day"), "nro_exportador"
    ).agg(F.sum("fobunitario").alias("total_fob"))
    top_exporters = rankings.top_n_per_group(weekly_totals, ["first_day"], top_n)
    top_exporters = top_exporters.withColumn("week_no", week_number("first_day"))
    top_exporters = rankings.format_ranking(top_exporters, "first_day")
    week_ranges = requests.withColumns(
        {name: week_start(name) for name in RANGE_COLUMNS}
    )
    results = join_days_in_range(week_ranges, top_exporters, "first_day")
    return results.select("request_id", "week", "rank", "nro_exportador", "total_fob")


def answer_weights(
    requests: DataFrame, facts: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return the mean daily weight ratio per valid request, computed once per distinct range."""
    ranges = requests.select(*RANGE_COLUMNS).distinct()
    results = (
        join_days_in_range(
            ranges, weights.daily_weight(facts, packages), "fecha_aceptacion"
        )
        .groupBy(*RANGE_COLUMNS)
        .agg(
            count(weights.RATIO_COLUMN).alias("days_used"),
            avg(weights.RATIO_COLUMN).alias(weights.RATIO_COLUMN),
        )
    )
    return spread_join(requests, results, RANGE_COLUMNS, "left").select(
        "request_id", zeroifnull("days_used").alias("days_used"), weights.RATIO_COLUMN
    )


def _filter_invalid(requests: DataFrame, *extra_errors: Column) -> DataFrame:
    date_errors = (
        when(parse_iso_date(col(name)).isNull(), f"bad_{name}")
        for name in RANGE_COLUMNS
    )
    reason = concat_ws(",", *extra_errors, *date_errors)
    return requests.withColumn("reason", reason).where("reason != ''")
