"""Queries that replay historical data through a streaming job and return its final result.

Each query replays its input in ``waves`` batches, stopping and resuming the job between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import EXPORTS, LAYOUTS, Layout
from quayside.queries.shared import union_sources
from quayside.sources.archive import archived_name
from quayside.sources.dataset import read_archive, read_raw
from quayside.sources.scratch import scratch_folder
from quayside.streaming.alerts import CompletenessAlerts, MissingPackageAlerts
from quayside.streaming.declarations import LatestDeclarations
from quayside.streaming.ingest import FileIngest, RowCuration
from quayside.streaming.replay import DEFAULT_WAVES as WAVES
from quayside.streaming.replay import replay_files, replay_rows
from quayside.streaming.reports import DailyTrend, WeeklyRanking, WeightPerPackage


def stream_ingest_files(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Ingest each file once as it arrives and return the ledger of per-file row counts."""

    def ingest_source(layout: Layout) -> DataFrame:
        job = FileIngest(spark, scratch_folder(spark, "stream"), layout)
        replay_files(job, read_archive(spark, data_dir, layout), waves)
        return job.result()

    return union_sources(spark, ingest_source).withColumn(
        "file_name", archived_name("file_name")
    )


def stream_curate_exports(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Curate, deduplicate and store export rows as they arrive."""
    job = RowCuration(spark, scratch_folder(spark, "stream"), EXPORTS)
    replay_rows(job, [read_raw(spark, data_dir, EXPORTS)], waves)
    return job.result()


def stream_daily_fob_trend(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain the daily FOB trend, updating past days for late-arriving rows."""
    job = DailyTrend(spark, scratch_folder(spark, "stream"))
    replay_rows(job, [read_raw(spark, data_dir, EXPORTS)], waves)
    return job.result()


def stream_weekly_ranking(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain the weekly exporter ranking, reranking past weeks for late-arriving rows."""
    job = WeeklyRanking(spark, scratch_folder(spark, "stream"))
    replay_rows(job, [read_raw(spark, data_dir, EXPORTS)], waves)
    return job.result()


def stream_weight_per_package(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Join the item and package streams to maintain the daily weight per package."""
    job = WeightPerPackage(spark, scratch_folder(spark, "stream"))
    replay_rows(job, [read_raw(spark, data_dir, layout) for layout in LAYOUTS], waves)
    return job.result()


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Alert on each arrival day and export column that falls below the completeness threshold."""
    job = CompletenessAlerts(spark, scratch_folder(spark, "stream"), EXPORTS)
    replay_rows(job, [read_raw(spark, data_dir, EXPORTS)], waves)
    return job.result()


def stream_latest_declarations(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain the latest version of each declaration as amendments arrive."""
    job = LatestDeclarations(spark, scratch_folder(spark, "stream"))
    replay_rows(job, [read_raw(spark, data_dir, EXPORTS)], waves)
    return job.result()


def stream_missing_packages(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Alert when no matching package row arrives within a day of a declaration's items."""
    job = MissingPackageAlerts(spark, scratch_folder(spark, "stream"))
    replay_rows(job, [read_raw(spark, data_dir, layout) for layout in LAYOUTS], waves)
    job.close()
    return job.result()
