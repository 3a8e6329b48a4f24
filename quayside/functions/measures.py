"""Metric expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_number, lit, nanvl, when

# Monetary totals are compared at this precision so that summation order cannot break a tie.
TOTAL_DECIMALS = 4

_CODES_PER_CHAPTER = 1_000_000


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is not positive."""
    return nan_to_null(when(previous > 0, (current - previous) / previous * 100))


def percentage(count_col: str, total_col: str) -> Column:
    """Return ``count_col`` as a percentage of ``total_col``, rounded half-even to two decimals.

    Integer arithmetic prevents floating-point error from affecting how exact ties are rounded.
    """
    basis_points = f"(`{count_col}` * 10000L) div nullif(`{total_col}`, 0)"
    twice_remainder = f"2 * ((`{count_col}` * 10000L) % nullif(`{total_col}`, 0))"
    return expr(
        f"({basis_points} + int({twice_remainder} + {basis_points} % 2 > `{total_col}`)) / 100D"
    )


def format_percent(value: Column | str) -> Column:
    """Format a percentage for display, such as ``12.50%``, preserving nulls."""
    return concat(format_number(value, 2), lit("%"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def tariff_chapter(code_col: str = "codigoarancel") -> Column:
    """Return the chapter of an eight-digit tariff code, using floor division by one million."""
    return expr(
        f"`{code_col}` div {_CODES_PER_CHAPTER} - int(`{code_col}` % {_CODES_PER_CHAPTER} < 0)"
    )
