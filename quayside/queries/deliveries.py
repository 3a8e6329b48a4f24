"""Queries that curate the delivered raw rows and merge them into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import EXPORTS, LAYOUTS, PACKAGES, Layout
from quayside.operators import curation, versions
from quayside.plans import loading, merges
from quayside.plans.ranking_ledger import RankingLedger
from quayside.plans.warehouse import Warehouse
from quayside.queries.shared import union_sources, create_seeded_warehouse
from quayside.sources.dataset import read_raw, read_stored
from quayside.sources.scratch import scratch_folder


def curate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, trim, validate, cast and write the raw export rows; return the table."""
    return _curated(spark, data_dir, EXPORTS)


def curate_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, trim, validate, cast and write the raw package rows; return the table."""
    return _curated(spark, data_dir, PACKAGES)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with an invalid date or ID from both sources; return the quarantine table."""

    def get_rejected_rows(layout: Layout) -> DataFrame:
        invalid_df = curation.get_invalid_rows(
            read_raw(spark, data_dir, layout), layout
        )
        return curation.rejected_rows(invalid_df, layout)

    quarantine = Warehouse.temporary(spark).quarantine
    quarantine.reset()
    quarantine.append(union_sources(spark, get_rejected_rows))
    return quarantine.read()


def integer_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables with whole-number columns narrowed to integers; report the types."""
    warehouse = Warehouse.temporary(spark)

    def load_source(layout: Layout) -> DataFrame:
        return loading.load_with_narrowed_types(
            warehouse, read_raw(spark, data_dir, layout), layout
        )

    return union_sources(spark, load_source)


def recover_rejected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover export rows rejected only for an invalid date, using their package rows' date."""
    raw_dfs = (read_raw(spark, data_dir, layout) for layout in LAYOUTS)
    return loading.recover_dates(*raw_dfs, Warehouse.temporary(spark).quarantine)


def upsert_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each declaration's latest delivery, replacing its rows; return the export table."""
    warehouse = create_seeded_warehouse(spark, data_dir, EXPORTS)
    merges.upsert_declarations(warehouse, read_raw(spark, data_dir, EXPORTS))
    return _read_with_origin(warehouse, EXPORTS)


def append_new_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered rows that are not already stored; return the package table."""
    warehouse = create_seeded_warehouse(spark, data_dir, PACKAGES)
    merges.append_new_packages(warehouse, read_raw(spark, data_dir, PACKAGES))
    return _read_with_origin(warehouse, PACKAGES)


def incremental_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored weekly ranking after incrementally applying each month's deliveries."""
    ledger = RankingLedger(spark, scratch_folder(spark, "ranking"))
    ledger.start(read_stored(spark, data_dir, EXPORTS))
    ledger.apply_by_month(read_raw(spark, data_dir, EXPORTS))
    return ledger.result()


def delivery_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge by classifying delivered declarations as new, changed or unchanged."""
    stored_df = read_stored(spark, data_dir, EXPORTS)
    return versions.compare_with_stored(
        stored_df, _read_curated_deliveries(spark, data_dir)
    )


def declaration_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each declaration's version history with validity intervals (SCD Type 2)."""
    history_df = versions.build_version_history(
        _read_curated_deliveries(spark, data_dir)
    )
    return Warehouse.temporary(spark).publish("declaration_history", history_df)


def _curated(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    loading.load_source(warehouse, read_raw(spark, data_dir, layout), layout)
    return warehouse.table(layout).read()


def _read_with_origin(warehouse: Warehouse, layout: Layout) -> DataFrame:
    return merges.with_provenance(warehouse.table(layout).read()).select(
        *layout.columns, "origin"
    )


def _read_curated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curate(
        read_raw(spark, data_dir, EXPORTS), EXPORTS, within=["received_at"]
    )
