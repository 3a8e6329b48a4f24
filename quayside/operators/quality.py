"""Profile column completeness, uniqueness and validity, and report data quality findings.

Every profile computes all of its metrics in one scan and returns one row per column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    format_string,
    get,
    grouping,
    inline,
    isnotnull,
    lit,
    rint,
    size,
    struct,
    when,
    year,
)

from quayside.functions.measures import format_percent, percentage
from quayside.operators.curation import MONTH_COLUMNS, with_month

EXPECTED_YEAR = 2025

# Percentage thresholds, compared after rounding to two decimals.
MIN_COMPLETENESS = 98.0
MIN_ID_UNIQUENESS = 100.0

_RECOMMENDATION_TEMPLATES = {
    "low_completeness": "Only %2$s of %1$s is filled. Look for gaps or unreadable text upstream.",
    "id_not_unique": "%1$s should be unique but is %2$s distinct. Check the source for repeats.",
}
_ALL_CLEAR_MESSAGE = "Every column is complete enough and the declaration id is unique."


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Return one row per column with its ``column_name`` and metrics, even for empty input."""
    metrics = [
        struct(lit(name).alias("column_name"), *build_metrics(name)) for name in columns
    ]
    return df.select(inline(array(metrics)))


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    checks: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count ``total_rows``, ``non_null``, ``distinct_values`` and ``passing`` per group and column.

    Each check is a predicate on one column, and ``passing`` counts the rows that satisfy it. Values
    are pre-aggregated, so even a heavily skewed value is shuffled only once per task.
    """
    name = coalesce(
        *(when(grouping(column) == 0, column.lower()) for column in columns)
    )
    value_counts = df.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    ).agg(name.alias("_column"), count("*").alias("_copies"))

    # Each grouping set nulls out the other columns, so only its own column's condition can hold.
    def any_of(conditions: Iterable[Column]) -> Column:
        return reduce(or_, conditions, lit(False))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("_copies")).otherwise(0))

    is_not_null = any_of(map(isnotnull, columns))
    return value_counts.groupBy(*keys, col("_column").alias("column_name")).agg(
        F.sum("_copies").alias("total_rows"),
        count_rows_where(is_not_null).alias("non_null"),
        count_if(is_not_null).alias("distinct_values"),
        count_rows_where(any_of(checks)).alias("passing"),
    )


def profile(
    df: DataFrame, columns: Sequence[str], expected_year: int = EXPECTED_YEAR
) -> DataFrame:
    """Compute exact counts and percentages per column. Empty input produces no rows.

    Two columns have a validity check: the acceptance date should fall in ``expected_year`` and
    the unit value should not be negative. Nulls fail both checks.
    """
    validity_checks = {
        "fechaacept": (
            f"percentage_in_{expected_year}",
            year("fechaacept") == expected_year,
        ),
        "fobunitario": ("percentage_positive", col("fobunitario") >= 0),
    }
    check_name = lit(None).cast("string")
    checks = []
    for column in map(str.lower, columns):
        if column in validity_checks:
            name, check = validity_checks[column]
            check_name = when(col("column_name") == column, name).otherwise(check_name)
            checks.append(check)

    return count_values(df, columns, checks).select(
        "column_name",
        "total_rows",
        "non_null",
        "distinct_values",
        percentage("non_null", "total_rows").alias("completeness"),
        percentage("distinct_values", "total_rows").alias("uniqueness"),
        check_name.alias("validity_check"),
        when(check_name.isNotNull(), percentage("passing", "total_rows")).alias(
            "validity"
        ),
    )


def is_incomplete() -> Column:
    """Return a predicate matching rows whose ``completeness`` is below the threshold."""
    return col("completeness") < MIN_COMPLETENESS


def with_findings(profile_df: DataFrame) -> DataFrame:
    """Add ``finding`` to a profile: the first rule that the column violates, if any."""
    return profile_df.withColumn("finding", get(_rule_violations(), 0)["rule"])


def build_recommendations(profile_df: DataFrame) -> DataFrame:
    """Return one recommendation per column and violated rule, or a single ``all_clear`` row.

    An empty profile produces no rows.
    """
    all_clear = _finding_struct(
        lit("*"), "all_clear", lit(None).cast("double"), lit(_ALL_CLEAR_MESSAGE)
    )
    violations = flatten(collect_list(_rule_violations()))
    findings = when(size(violations) > 0, violations).when(
        count("*") > 0, array(all_clear)
    )
    return profile_df.agg(findings.alias("advice")).select(inline("advice"))


def format_profile(profile_df: DataFrame) -> DataFrame:
    """Format a profile's percentages for display, e.g. ``12.50%``."""
    percent_columns = ("completeness", "uniqueness", "validity")
    return profile_df.withColumns(
        {name: format_percent(name) for name in percent_columns}
    )


def monthly_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each numeric column's cardinality and rate of zeros (the fill value) by month."""
    zero_checks = [col(column) == 0 for column in columns]
    return count_values(with_month(df), columns, zero_checks, MONTH_COLUMNS).select(
        *MONTH_COLUMNS,
        "column_name",
        "total_rows",
        "distinct_values",
        col("passing").alias("zero_rows"),
        percentage("distinct_values", "total_rows").alias("uniqueness"),
        percentage("passing", "total_rows").alias("zero_percentage"),
    )


def infer_narrowest_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer ``bigint`` for each numeric column if the cast is lossless, otherwise ``double``."""

    def build_metrics(name: str) -> list[Column]:
        value = col(name)
        fractional = count_if(value != rint(value))
        overflows = count_if((value < -(2.0**63)) | (value >= 2.0**63))
        return [
            count("*").alias("row_count"),
            fractional.alias("fractional_rows"),
            when(fractional + overflows == 0, "bigint")
            .otherwise("double")
            .alias("stored_type"),
        ]

    return aggregate_per_column(df, columns, build_metrics)


def _rule_violations() -> Column:
    """Return a profile row's rule violations as an array in priority order."""
    column = col("column_name")
    has_duplicate_ids = (column == "numeroident") & (
        col("uniqueness") < MIN_ID_UNIQUENESS
    )

    def check_rule(rule: str, is_violated: Column, metric: str) -> Column:
        message = format_string(
            _RECOMMENDATION_TEMPLATES[rule], column, format_percent(metric)
        )
        return when(is_violated, _finding_struct(column, rule, col(metric), message))

    return array_compact(
        array(
            check_rule("low_completeness", is_incomplete(), "completeness"),
            check_rule("id_not_unique", has_duplicate_ids, "uniqueness"),
        )
    )


def _finding_struct(
    column: Column, rule: str, metric: Column, message: Column
) -> Column:
    return struct(
        column.alias("column_name"),
        lit(rule).alias("rule"),
        metric.alias("percentage"),
        message.alias("message"),
    )
