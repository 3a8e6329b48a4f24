"""Audit archived file lines against the file catalog and the configured field positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    nvl2,
    posexplode,
    size,
    struct,
    when,
)

from quayside.functions.delimited import is_blank, split_fields
from quayside.functions.parsing import parse_amount, parse_date, trim_padding
from quayside.layouts import Layout
from quayside.operators.curation import parse_valid_rows
from quayside.operators.quality import aggregate_per_column
from quayside.sources.files import unquote_fields, select_named_fields


def audit_files(catalog: DataFrame, lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the state of each of a source's files that is in the catalog or has archived lines.

    Files that were read also get total, blank and short line counts and a maximum field count.
    """
    line = col("line_text")
    field_count = when(is_blank(line), 0).otherwise(
        size(split_fields(line, layout.separator))
    )
    metrics = {
        "line_count": F.count("*"),
        "blank_lines": count_if(col("width") == 0),
        "short_lines": count_if(col("width").between(1, layout.fields_needed - 1)),
        "max_fields": F.max("width"),
    }
    file_stats = (
        lines.withColumn("width", field_count)
        .groupBy("file_name")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    expected_files = catalog.where(col("source_name") == layout.source_name)
    state = (
        when(isnull("readable"), "unlisted")
        .when(~col("readable"), "unreadable")
        .when(isnull("line_count"), "missing")
        .otherwise("read")
    )
    return expected_files.join(file_stats, "file_name", "full").select(
        lit(layout.source_name).alias("source_name"),
        "file_name",
        state.alias("file_state"),
        *(when(state == "read", col(name)).alias(name) for name in metrics),
    )


def profile_field_positions(lines: DataFrame, layout: Layout) -> DataFrame:
    """Profile the completeness, cardinality and parseable types of each field position.

    Values are pre-aggregated, so each distinct value of a position is unquoted and parsed once.
    """
    line = col("line_text")
    fields = lines.where(~is_blank(line)).select(
        posexplode(split_fields(line, layout.separator)).alias(
            "field_position", "value"
        )
    )
    value_counts = unquote_fields(
        fields.groupBy("field_position", "value").count(), ["value"]
    )
    value_counts = value_counts.withColumn("text", trim_padding("value"))
    text, count = col("text"), col("count")
    value_exprs = {
        "non_null": col("value"),
        "date_values": parse_date(text),
        "number_values": parse_amount(text, layout.decimal_mark),
    }
    non_null_count, date_count, number_count = (
        F.sum(nvl2(expr, count, lit(0))).alias(name)
        for name, expr in value_exprs.items()
    )
    return value_counts.groupBy("field_position").agg(
        F.sum(count).alias("line_count"),
        non_null_count,
        count_distinct("value").alias("distinct_values"),
        date_count,
        number_count,
        F.max(length("value")).alias("max_length"),
    )


def compare_layouts(lines: DataFrame, old: Layout, new: Layout) -> DataFrame:
    """Compare each numeric column when the same lines are parsed with two layouts.

    Only rows that a load would store are counted: those that are valid, after deduplication.
    Reports the rows whose value differs after null filling, the zeros under each layout, and the
    rows that change from or to zero. Both layouts must use the same separator and column names.
    """
    split_lines = lines.select(
        split_fields(col("line_text"), new.separator).alias("fields")
    )
    raw_fields = select_named_fields(split_lines, new, ["fields"])
    raw_fields = raw_fields.select("fields", struct(*new.columns).alias("new"))
    old_parsed = parse_valid_rows(
        select_named_fields(raw_fields, old, ["new"]).distinct(), old
    )
    paired = parse_valid_rows(
        old_parsed.select(struct(*old.columns).alias("old"), "new.*"), new
    )

    def build_metrics(name: str) -> list[Column]:
        was_zero = col("old")[name] == 0
        is_zero = col(name) == 0
        return [
            F.count("*").alias("total_rows"),
            count_if(col("old")[name] != col(name)).alias("changed_rows"),
            count_if(was_zero).alias("old_zero_rows"),
            count_if(is_zero).alias("new_zero_rows"),
            count_if(was_zero & ~is_zero).alias("zero_to_value_rows"),
            count_if(~was_zero & is_zero).alias("value_to_zero_rows"),
        ]

    return aggregate_per_column(paired, new.number_columns, build_metrics).where(
        "total_rows > 0"
    )
