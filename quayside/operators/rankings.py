"""Rank exporters by their summed unit FOB value. Ties share a rank and leave a gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, rank, when

from quayside.functions.calendar import week_label, week_number, expand_to_full_weeks
from quayside.functions.measures import TOTAL_DECIMALS, nan_to_null
from quayside.operators.curation import with_month
from quayside.operators.facts import filter_by_acceptance_date
from quayside.operators.ordering import quantile_boundaries, with_rank
from quayside.sources.scratch import Staged, stage


def weekly_totals(facts: DataFrame) -> DataFrame:
    """Compute ``total_fob`` per ``week_no`` and exporter. Totals are additive across batches."""
    return facts.groupBy(
        week_number("fechaacept").alias("week_no"), "nro_exportador"
    ).agg(F.sum("fobunitario").alias("total_fob"))


def stage_totals(totals: DataFrame) -> Staged:
    """Stage ``weekly_totals`` for ``rank_weeks``."""
    return stage(totals, cuts=quantile_boundaries(_rounded_total()))


def rank_weeks(totals: Staged) -> DataFrame:
    """Add each exporter's ``rank`` within its week to ``weekly_totals``."""
    return with_rank(totals, ["week_no"], _rounded_total())


def top_n_per_group(totals: DataFrame, keys: Sequence[str], top_n: int) -> DataFrame:
    """Return the rows of each group with a ``rank`` of at most ``top_n``.

    Spark applies the rank limit to every input partition before the shuffle, so the window receives
    only a few candidates from each, regardless of group size.
    """
    rank_window = Window.partitionBy(*keys).orderBy(_rounded_total().desc())
    ranked = totals.withColumn("rank", rank().over(rank_window)).where(
        col("rank") <= top_n
    )
    return ranked.withColumn("rank", col("rank").cast("long"))


def format_ranking(ranked: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the output columns of a ranking, with the week formatted as ``YYYY-WW``."""
    return ranked.select(
        week_label(col("week_no")).alias("week"),
        "rank",
        "nro_exportador",
        nan_to_null(col("total_fob")).alias("total_fob"),
        *extra_columns,
    )


def weekly_ranking(facts: DataFrame) -> DataFrame:
    """Rank all exporters within each week."""
    return format_ranking(rank_weeks(stage_totals(weekly_totals(facts))))


def weekly_ranking_between(
    facts: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Rank exporters in each week that overlaps the range, including its days outside the range."""
    return weekly_ranking(
        filter_by_acceptance_date(facts, *expand_to_full_weeks(start, end))
    )


def rank_movement(facts: DataFrame) -> DataFrame:
    """Return the full ranking with each exporter's rank change from the previous non-empty week."""
    totals = stage_totals(weekly_totals(facts))
    # The broadcast table and each partition of both windows hold at most 54 rows per year.
    weeks = totals.rows.select("week_no").distinct()
    weeks = weeks.withColumn(
        "week_before", lag("week_no").over(Window.orderBy("week_no"))
    )
    ranked = rank_weeks(totals).join(broadcast(weeks), "week_no")
    exporter_window = Window.partitionBy("nro_exportador").orderBy("week_no")
    in_prev_week = lag("week_no").over(exporter_window) == col("week_before")
    prev_rank = when(in_prev_week, lag("rank").over(exporter_window))
    rank_gain = prev_rank - col("rank")
    return format_ranking(
        ranked, prev_rank.alias("previous_rank"), rank_gain.alias("places_gained")
    )


def top_exporters_by_tariff(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top exporters per month and tariff code, with their market share."""
    group_keys = ["anio", "mes", "codigoarancel"]
    totals = (
        with_month(facts)
        .groupBy(*group_keys, "nro_exportador")
        .agg(F.sum("fobunitario").alias("total_fob"))
    )
    market_totals = totals.groupBy(*group_keys).agg(F.sum("total_fob").alias("market"))
    share = when(
        F.round("market", TOTAL_DECIMALS) > 0, col("total_fob") / col("market")
    )
    return (
        top_n_per_group(totals, group_keys, top_n)
        .join(market_totals, group_keys)
        .select(
            *group_keys, "nro_exportador", "rank", "total_fob", share.alias("share")
        )
    )


def _rounded_total() -> Column:
    return F.round("total_fob", TOTAL_DECIMALS)
