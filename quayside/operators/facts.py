"""The fact table behind all date-range queries, and date filters that prune its partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    isnotnull,
    lit,
    make_date,
    trunc,
    when,
    zeroifnull,
)

from quayside.functions.calendar import Month, date_literal
from quayside.operators.curation import MONTH_COLUMNS


def fact_rows(exports: DataFrame) -> DataFrame:
    """Select the six analytical columns and cast them to a fixed schema.

    Codes are rounded half to even. A code that overflows 64 bits becomes 0, meaning unknown.
    """

    def cast_code(name: str) -> Column:
        code = zeroifnull(bround(name).try_cast("long"))
        return when(isnotnull(name), code).alias(name)

    return exports.select(
        col("fechaacept").cast("date"),
        col("numeroident").cast("long"),
        cast_code("nro_exportador"),
        cast_code("codigoarancel"),
        col("fobunitario").cast("double"),
        col("pesobrutoitem").cast("double"),
    )


def filter_by_acceptance_date(
    facts: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Return the rows with an acceptance date from ``start`` to ``end`` inclusive.

    If the table is partitioned by month, partitions outside the range are pruned.
    """
    start, end = (
        date_literal(day) if isinstance(day, date) else day for day in (start, end)
    )
    in_range = col("fechaacept").between(start, end)
    if set(MONTH_COLUMNS) <= set(facts.columns):
        month = make_date("anio", "mes", lit(1))
        in_range &= month.between(trunc(start, "month"), end)
    return facts.where(in_range)


def in_months(months: Iterable[Month]) -> Column:
    """Return a predicate matching rows whose ``anio`` and ``mes`` are in ``months``."""
    return (col("anio") * 100 + col("mes")).isin(
        [year * 100 + month for year, month in months]
    )
