"""Audit issues masked by curation: duplicates, zero fills, rejected values and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from quayside.functions.parsing import text_shape, trim_padding
from quayside.layouts import EXPORTS, Layout
from quayside.operators import quality
from quayside.operators.curation import (
    parse_valid_rows,
    deduplicate_rows,
    get_invalid_rows,
    cast_columns,
)
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage

_EMPTY_PLACEHOLDER = "(empty)"


def duplicate_rows(raw: DataFrame, layout: Layout) -> DataFrame:
    """Return each duplicated raw row with its occurrence counts and first and last arrival times.

    The first pass shuffles only hashes. Only rows with a duplicate hash are then compared in full.
    """
    hashed = raw.withColumn("row_hash", xxhash64(*layout.columns))
    duplicate_hashes = stage(
        hashed.groupBy("row_hash").count().where("count > 1").drop("count")
    )
    candidates = lookup_join(hashed, duplicate_hashes, ["row_hash"], "left_semi")
    deliveries = deduplicate_rows(candidates, layout, ["received_at"])
    row_stats = deliveries.groupBy(*layout.columns).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return row_stats.where("copies > 1")


def profile_before_fill(
    raw: DataFrame, layout: Layout, expected_year: int = quality.EXPECTED_YEAR
) -> DataFrame:
    """Profile the deduplicated, typed rows before invalid rows are rejected or nulls are filled."""
    typed = cast_columns(deduplicate_rows(raw, layout), layout)
    return quality.profile(typed, layout.columns, expected_year).select(
        lit(layout.source_name).alias("source_name"),
        "*",
        quality.is_incomplete().alias("low_completeness"),
    )


def zero_fills(raw: DataFrame, layout: Layout) -> DataFrame:
    """Count valid rows per numeric column as missing, unparseable, zero, negative or positive."""
    text_flags = {
        f"{name}_had_text": coalesce(trim_padding(name) != "", lit(False))
        for name in layout.number_columns
    }
    valid = parse_valid_rows(
        deduplicate_rows(raw, layout).withColumns(text_flags), layout, fill=None
    )

    def build_metrics(name: str) -> list[Column]:
        value = col(name)
        had_text = col(f"{name}_had_text")
        return [
            count_if(~had_text).alias("missing_rows"),
            count_if(had_text & value.isNull()).alias("unreadable_rows"),
            count_if(value == 0).alias("zero_rows"),
            count_if(value < 0).alias("negative_rows"),
            count_if(value > 0).alias("positive_rows"),
        ]

    return quality.aggregate_per_column(valid, layout.number_columns, build_metrics)


def fault_patterns(raw: DataFrame, layout: Layout) -> DataFrame:
    """Count the invalid dates and IDs in the deduplicated rows by text pattern."""

    def capture_invalid(name: str) -> Column:
        text = nullif(trim_padding(col("rejected_text")[name]), lit("")).alias("text")
        return when(isnull(name), struct(lit(name).alias("column_name"), text))

    errors = array(
        capture_invalid(layout.date_column), capture_invalid(layout.id_column)
    )
    invalid_values = get_invalid_rows(raw, layout).select(inline(array_compact(errors)))
    return invalid_values.groupBy(
        lit(layout.source_name).alias("source_name"),
        "column_name",
        coalesce(text_shape(col("text")), lit(_EMPTY_PLACEHOLDER)).alias("pattern"),
    ).agg(count("*").alias("rejected_rows"), F.min("text").alias("example"))


def late_restatement(raw_exports: DataFrame, allowed_lag_days: int = 2) -> DataFrame:
    """Compute the mean unit value per acceptance date, with and without late-arriving rows."""
    first_arrivals = raw_exports.groupBy(*EXPORTS.columns).agg(
        F.min("received_at").alias("received_at")
    )
    valid = parse_valid_rows(first_arrivals, EXPORTS)
    valid = valid.withColumn(
        "lag", datediff(col("received_at").cast("date"), "fechaacept")
    )
    is_late = col("lag") > allowed_lag_days
    return valid.groupBy("fechaacept").agg(
        count("*").alias("row_count"),
        count_if(is_late).alias("late_rows"),
        F.max("lag").alias("max_lag_days"),
        avg(when(~is_late, col("fobunitario"))).alias("early_average_fob"),
        avg("fobunitario").alias("final_average_fob"),
    )
