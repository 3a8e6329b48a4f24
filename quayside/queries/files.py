"""Queries that read delimited source files restored from their archived lines."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from quayside.concurrency import map_concurrently
from quayside.functions.calendar import Month
from quayside.layouts import EXPORTS, LAYOUTS, LEGACY_EXPORTS, PACKAGES, Layout
from quayside.operators import file_audits, quality, repair
from quayside.operators.curation import MONTH_COLUMNS
from quayside.operators.facts import in_months
from quayside.plans import merges
from quayside.plans.refresh import refresh, replace_sources, report_quality
from quayside.plans.warehouse import FACTS, Warehouse
from quayside.queries.reports import END, START
from quayside.queries.shared import (
    union_sources,
    model_sizes,
    restore_files,
    create_seeded_warehouse,
)
from quayside.sources.archive import archived_name, restore_archives
from quayside.sources.dataset import read_archive, read_raw
from quayside.sources.files import extract
from quayside.sources.multiline import extract_multiline
from quayside.sources.scratch import scratch_folder, scratch_space, stage

RELOADED_MONTHS = ((2025, 3), (2025, 4))


def extract_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the configured fields from each line of the export files as untrimmed strings."""
    return _extract_source(spark, data_dir, EXPORTS, scratch_folder(spark, "input"))


def extract_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the configured fields from each line of the package files as untrimmed strings."""
    return _extract_source(spark, data_dir, PACKAGES, scratch_folder(spark, "input"))


def extract_multiline_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the export files, allowing quoted fields to span multiple lines."""
    with scratch_space(spark, "input") as input_dir:
        file_names = read_archive(spark, data_dir, EXPORTS).restore(
            input_dir, keep_order=True
        )
        records_df = extract_multiline(spark, input_dir, file_names, EXPORTS)
    return records_df.withColumn("file_name", archived_name("file_name"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty warehouse from both sources' files; return the row count reconciliation."""
    with scratch_space(spark, "input") as input_dir:
        file_names = restore_files(spark, data_dir, input_dir)
        report = refresh(
            spark, input_dir, scratch_folder(spark, "warehouse"), file_names
        )
    return report.row_accounts()


def configured_folder_refresh(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Refresh from a flat directory with integer narrowing; profile the stored numeric columns."""
    with scratch_space(spark, "input") as input_dir:
        file_names = restore_archives(
            [read_archive(spark, data_dir, layout) for layout in layouts], input_dir
        )
        output_dir = scratch_folder(spark, "warehouse")
        report = refresh(
            spark,
            input_dir,
            output_dir,
            file_names,
            layouts=layouts,
            flat=True,
            narrow=True,
        )
    tables = {layout.table_name: report.warehouse.table(layout) for layout in layouts}
    numeric_columns = {name for layout in layouts for name in layout.number_columns}

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        def build_aggregates(name: str) -> list[Column]:
            return [
                lit(dict(df.dtypes)[name]).alias("stored_type"),
                count("*").alias("row_count"),
                count_if(col(name) == 0).alias("zero_rows"),
                F.sum(col(name).cast("double")).alias("amount"),
            ]

        stats_df = quality.aggregate_per_column(
            df, sorted(numeric_columns.intersection(df.columns)), build_aggregates
        )
        return stats_df.where("row_count > 0").select(
            lit(table_name).alias("table_name"), "*"
        )

    tables[FACTS] = report.warehouse.facts
    return reduce(
        DataFrame.union,
        (profile_table(name, table.read()) for name, table in tables.items()),
    )


def files_to_daily_trend(
    spark: SparkSession, data_dir: str, start: date | str = START, end: date | str = END
) -> DataFrame:
    """Load the export files into a new warehouse and query the daily FOB trend."""
    warehouse = _load_warehouse(spark, data_dir, EXPORTS)
    warehouse.build_facts()
    return warehouse.daily_trend(start, end)


def files_to_weekly_ranking(
    spark: SparkSession, data_dir: str, start: date | str = START, end: date | str = END
) -> DataFrame:
    """Load the export files into a new warehouse and query the weekly exporter ranking."""
    warehouse = _load_warehouse(spark, data_dir, EXPORTS)
    warehouse.build_models()
    return warehouse.weekly_ranking(start, end)


def files_to_average_weight(
    spark: SparkSession, data_dir: str, start: date | str = START, end: date | str = END
) -> DataFrame:
    """Load both sources' files into a new warehouse and query the average weight per package."""
    warehouse = _load_warehouse(spark, data_dir, *LAYOUTS)
    warehouse.build_facts()
    return warehouse.average_weight(start, end)


def files_to_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files, profile the written table and report each column's quality finding."""
    return quality.with_findings(
        report_quality(_load_warehouse(spark, data_dir, EXPORTS))
    )


def legacy_parity_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy loader's export table, including its bugs, to verify a migration."""
    warehouse = _load_warehouse(spark, data_dir, LEGACY_EXPORTS)
    return warehouse.table(EXPORTS).read().select(*EXPORTS.columns)


def migration_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each export column that differ between the legacy and current loaders."""
    lines_df = read_archive(spark, data_dir, EXPORTS).readable_lines()
    return file_audits.compare_layouts(lines_df, LEGACY_EXPORTS, EXPORTS)


def reload_months(
    spark: SparkSession, data_dir: str, months: Collection[Month] = RELOADED_MONTHS
) -> DataFrame:
    """Reload the given months of stored exports from the files; summarise the table by month."""
    warehouse = create_seeded_warehouse(spark, data_dir, EXPORTS)
    with scratch_space(spark, "input") as input_dir:
        raw_df = _extract_source(spark, data_dir, EXPORTS, input_dir)
        report = merges.reload_months(warehouse, raw_df, months)
    return (
        warehouse.table(EXPORTS)
        .read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            in_months(report.reloaded).alias("reloaded"),
            count("*").alias("row_count"),
            count_distinct("numeroident").alias("declarations"),
            F.sum("fobunitario").alias("total_fob"),
        )
    )


def models_stay_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each model's row count and sum initially and after a reload, upsert and append."""
    warehouse = create_seeded_warehouse(spark, data_dir, *LAYOUTS)
    snapshots = []

    def snapshot_model_sizes() -> None:
        snapshots.append(
            stage(
                model_sizes(spark).select(lit(len(snapshots)).alias("stage"), "*")
            ).rows
        )

    warehouse.build_models()
    snapshot_model_sizes()
    with scratch_space(spark, "input") as input_dir:
        merges.reload_months(
            warehouse,
            _extract_source(spark, data_dir, EXPORTS, input_dir),
            RELOADED_MONTHS,
        )
    snapshot_model_sizes()
    merges.upsert_declarations(warehouse, read_raw(spark, data_dir, EXPORTS))
    snapshot_model_sizes()
    merges.append_new_packages(warehouse, read_raw(spark, data_dir, PACKAGES))
    snapshot_model_sizes()
    return reduce(DataFrame.union, snapshots)


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files as read, missing, unreadable or unlisted, with line and field counts."""

    def audit_source(layout: Layout) -> DataFrame:
        archive = read_archive(spark, data_dir, layout)
        return file_audits.audit_files(archive.catalog, archive.lines, layout)

    return union_sources(spark, audit_source)


def field_position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field position in the export files to verify the configured positions."""
    lines_df = read_archive(spark, data_dir, EXPORTS).readable_lines()
    return file_audits.profile_field_positions(lines_df, EXPORTS)


def repair_shifted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both sources' raw records by rejoining split lines and realigning shifted fields."""

    def repair_source(layout: Layout) -> DataFrame:
        return repair.repair_records(
            read_archive(spark, data_dir, layout).readable_lines(), layout
        )

    return union_sources(spark, repair_source)


def _extract_source(
    spark: SparkSession, data_dir: str, layout: Layout, input_dir: str
) -> DataFrame:
    source_dir = f"{input_dir}/{layout.source_name}"
    file_names = read_archive(spark, data_dir, layout).restore(source_dir)
    return extract(spark, [f"{source_dir}/{name}" for name in file_names], layout)


def _load_warehouse(spark: SparkSession, data_dir: str, *layouts: Layout) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with scratch_space(spark, "input") as input_dir:
        raw_dfs = map_concurrently(
            spark,
            lambda layout: _extract_source(spark, data_dir, layout, input_dir),
            layouts,
        )
        replace_sources(warehouse, dict(zip(layouts, raw_dfs)))
    return warehouse
