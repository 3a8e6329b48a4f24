"""Parse raw text rows into typed rows and rejected rows.

Order matters: deduplication runs on the untrimmed text, so rows that differ only in padding are
both kept. Each value is then trimmed and parsed. A row without a valid date or id is rejected
with its text unchanged; any other unparseable number is replaced with the fill value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, month, struct, when, year

from quayside.functions.calendar import timestamp_ntz_literal
from quayside.functions.parsing import (
    parse_amount,
    parse_code,
    parse_date,
    parse_id,
    trim_padding,
)
from quayside.layouts import Field, FieldKind, Layout

MONTH_COLUMNS = ("anio", "mes")


def deduplicate_rows(
    raw_df: DataFrame, layout: Layout, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows on their raw text, recording the occurrence count in ``copies``.

    ``within`` names extra key columns, such as a file or a delivery, that scope the deduplication.
    """
    return raw_df.groupBy(*within, *layout.columns).agg(count("*").alias("copies"))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim padding from the given string columns."""
    return df.withColumns({name: trim_padding(name) for name in columns})


def cast_columns(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Trim and cast the layout's columns, without rejecting rows or filling nulls.

    Other columns pass through unchanged.
    """
    return trim_columns(raw_df, layout.columns).withColumns(_typed_columns(layout))


def add_pushdown_barrier(typed_df: DataFrame) -> DataFrame:
    """Block predicate pushdown to avoid re-parsing, and report the row count to query listeners.

    The optimizer does not push filters past an observation. It would otherwise push filters on
    typed values down to the scan, inlining the parsing in each, which doubles the cost per row.
    """
    return typed_df.observe(f"typed_rows_{uuid4().hex}", count("*").alias("rows"))


def validate(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Apply ``cast_columns``, keeping each invalid row's original text in ``rejected_text``."""
    typed_df = cast_columns(
        raw_df.withColumn("rejected_text", struct(*layout.columns)), layout
    )
    return typed_df.withColumn(
        "rejected_text", when(~is_valid(layout), col("rejected_text"))
    )


def is_valid(layout: Layout) -> Column:
    """Return a predicate that checks that a typed row's date and id are both non-null."""
    return isnotnull(layout.date_column) & isnotnull(layout.id_column)


def valid_rows(
    typed_df: DataFrame, layout: Layout, fill: float | None = 0
) -> DataFrame:
    """Return the valid typed rows, replacing numeric nulls with ``fill``."""
    valid_df = typed_df.where(is_valid(layout)).drop("rejected_text", "copies")
    return valid_df if fill is None else valid_df.fillna(fill, layout.number_columns)


def rejected_rows(validated_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the source, reason and untrimmed text of each invalid row from ``validate``."""
    reason = (
        when(isnotnull(layout.id_column), "bad_date")
        .when(isnotnull(layout.date_column), "bad_id")
        .otherwise("bad_date_and_id")
    )
    return validated_df.where(~is_valid(layout)).select(
        lit(layout.source_name).alias("source_name"),
        reason.alias("reason"),
        "rejected_text.*",
    )


def get_invalid_rows(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Return distinct invalid rows in the schema of ``validate``. Valid rows are never shuffled."""
    _, invalid_df = split_by_validity(raw_df, layout)
    return validate(invalid_df.distinct(), layout)


def split_by_validity(raw_df: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those with a valid date and id and the rest, leaving values unchanged."""
    typed_df = cast_columns(raw_df.withColumn("text", struct(*layout.columns)), layout)
    flagged_df = add_pushdown_barrier(
        typed_df.select("text", is_valid(layout).alias("valid"))
    )
    return flagged_df.where("valid").select("text.*"), flagged_df.where(
        "NOT valid"
    ).select("text.*")


def parse_valid_rows(
    raw_df: DataFrame, layout: Layout, fill: float | None = 0
) -> DataFrame:
    """Parse raw rows, drop invalid ones and fill numeric nulls. Duplicates are kept."""
    return valid_rows(add_pushdown_barrier(cast_columns(raw_df, layout)), layout, fill)


def curate(
    raw_df: DataFrame,
    layout: Layout,
    within: Sequence[str] = (),
    fill: float | None = 0,
) -> DataFrame:
    """Deduplicate and parse raw rows, drop invalid ones and fill numeric nulls."""
    return parse_valid_rows(
        raw_df.select(*within, *layout.columns).distinct(), layout, fill
    )


def with_month(df: DataFrame, date_column: str = "fechaacept") -> DataFrame:
    """Add the year ``anio`` and the month ``mes`` of a date column."""
    return df.withColumns({"anio": year(date_column), "mes": month(date_column)})


def with_load_columns(df: DataFrame, layout: Layout, read_at: datetime) -> DataFrame:
    """Add load metadata: the read timestamp, the year and month, and the processing timestamp.

    Both timestamps are literals, so retried tasks and repeated actions give the same values.
    """
    df = df.withColumn("hora_lectura_archivo", timestamp_ntz_literal(read_at))
    df = with_month(df, layout.date_column)
    return df.withColumn("hora_procesamiento", timestamp_ntz_literal(datetime.now()))


@cache
def _typed_columns(layout: Layout) -> dict[str, Column]:
    """Build the parsing expression for each field.

    Cached per layout, since it takes hundreds of JVM calls and every batch needs the result.
    """
    return {
        field.name: _parse_field(field, layout.decimal_mark) for field in layout.fields
    }


def _parse_field(field: Field, decimal_mark: str) -> Column:
    text = col(field.name)
    if field.kind is FieldKind.DATE:
        return parse_date(text)
    if field.kind is FieldKind.ID:
        return parse_id(text)
    if field.kind is FieldKind.CODE:
        return parse_code(text, decimal_mark)
    return parse_amount(text, decimal_mark)
