"""Data quality and consistency queries for the raw and stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.layouts import EXPORTS, Layout
from quayside.operators import declarations, quality, raw_audits, tariffs
from quayside.plans.warehouse import Warehouse
from quayside.queries.shared import union_sources
from quayside.sources.dataset import (
    read_raw,
    read_stored,
    read_table,
    read_stored_tables,
)


def quality_profile(
    spark: SparkSession, data_dir: str, expected_year: int = quality.EXPECTED_YEAR
) -> DataFrame:
    """Profile the completeness, uniqueness and validity of each column in the stored exports."""
    return quality.profile(
        read_stored(spark, data_dir, EXPORTS), EXPORTS.columns, expected_year
    )


def quality_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for incomplete columns and duplicate ids in the stored exports."""
    return quality.build_recommendations(quality_profile(spark, data_dir))


def quality_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the quality profile and findings for display, with percentages like ``12.50%``."""
    return quality.format_profile(
        quality.with_findings(quality_profile(spark, data_dir))
    )


def quality_before_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both raw sources before row rejection and zero fill mask their missing values."""
    return _audit_raw_sources(spark, data_dir, raw_audits.profile_before_fill)


def monthly_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile uniqueness and zero values by month in both stored tables to detect bad loads."""

    def profile_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        numeric_columns = [column for column in df.columns if column != "fechaacept"]
        return quality.monthly_profile(df, numeric_columns).select(
            lit(name).alias("table_name"), "*"
        )

    return profile_table("stored_exports").union(profile_table("stored_packages"))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw export rows with their occurrence counts and arrival times."""
    return raw_audits.duplicate_rows(read_raw(spark, data_dir, EXPORTS), EXPORTS)


def zero_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true zeros from missing and unparseable values in each numeric column."""
    return _audit_raw_sources(spark, data_dir, raw_audits.zero_fills)


def reject_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rejected dates and ids by text pattern to identify the errors worth fixing."""
    return _audit_raw_sources(spark, data_dir, raw_audits.fault_patterns)


def late_delivery_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving rows change daily mean FOB between an early and the latest refresh."""
    return raw_audits.late_restatement(read_raw(spark, data_dir, EXPORTS))


def declaration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one row per declaration, combining its items and packages."""
    summary = declarations.summarise(*read_stored_tables(spark, data_dir))
    return Warehouse.temporary(spark).publish("declarations", summary)


def package_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations dropped from the weight report or whose export and package dates differ."""
    return declarations.reconcile(*read_stored_tables(spark, data_dir))


def repeated_declaration_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repeated id as a conflict, a duplicate or a multi-item declaration."""
    return declarations.classify_duplicate_ids(read_stored(spark, data_dir, EXPORTS))


def declaration_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations whose item weights do not add up to their declared gross weight."""
    return declarations.find_weight_mismatches(read_stored(spark, data_dir, EXPORTS))


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose unit value is far from the median for their tariff code."""
    return tariffs.find_outliers(read_stored(spark, data_dir, EXPORTS))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each month's declarations for manual review."""
    return declarations.monthly_sample(read_stored(spark, data_dir, EXPORTS))


def _audit_raw_sources(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    return union_sources(
        spark, lambda layout: audit(read_raw(spark, data_dir, layout), layout)
    )
