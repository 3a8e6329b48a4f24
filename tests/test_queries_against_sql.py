"""Tests that every query with a SQL equivalent returns the same rows as that SQL.

Each query runs on the sample tables, on small edge-case tables, and on empty tables. Automatic
broadcast joins are disabled for the edge-case tables to exercise the plans used at scale.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.queries import (
    audits,
    audits_sql,
    batches,
    batches_sql,
    deliveries,
    deliveries_sql,
    files,
    files_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

EQUIVALENT_SQL = {
    files.extract_exports: files_sql.EXTRACTED_EXPORTS,
    files.extract_packages: files_sql.EXTRACTED_PACKAGES,
    files.full_refresh: files_sql.LOAD_COUNTS,
    files.configured_folder_refresh: files_sql.NARROWED_COLUMNS,
    files.models_stay_current: files_sql.MODEL_SIZES_AFTER_EACH_LOAD,
    files.files_to_daily_trend: files_sql.DAILY_TREND,
    files.files_to_weekly_ranking: files_sql.WEEKLY_RANKING,
    files.files_to_average_weight: files_sql.AVERAGE_WEIGHT,
    files.files_to_quality_report: files_sql.QUALITY_REPORT,
    files.legacy_parity_exports: files_sql.LEGACY_EXPORTS,
    files.migration_differences: files_sql.MIGRATION_DIFFERENCES,
    files.reload_months: files_sql.RELOADED_MONTHS,
    files.source_file_audit: files_sql.FILE_STATES,
    files.field_position_profile: files_sql.POSITION_PROFILE,
    deliveries.curate_exports: deliveries_sql.CURATED_EXPORTS,
    deliveries.curate_packages: deliveries_sql.CURATED_PACKAGES,
    deliveries.quarantine_rejects: deliveries_sql.REJECTS,
    deliveries.integer_narrowing: deliveries_sql.NARROWEST_TYPES,
    deliveries.recover_rejected_dates: deliveries_sql.RECOVERED_ROWS,
    deliveries.upsert_declarations: deliveries_sql.MERGED_EXPORTS,
    deliveries.append_new_packages: deliveries_sql.EXTENDED_PACKAGES,
    deliveries.incremental_weekly_ranking: deliveries_sql.MERGED_RANKING,
    deliveries.delivery_change_report: deliveries_sql.DELIVERY_CHANGES,
    deliveries.declaration_version_history: deliveries_sql.VERSION_HISTORY,
    reports.daily_fob_trend: reports_sql.DAILY_TREND,
    reports.weekly_exporter_ranking: reports_sql.WEEKLY_RANKING,
    reports.average_weight_per_package: reports_sql.AVERAGE_WEIGHT,
    reports.average_weight_no_fanout: reports_sql.AVERAGE_WEIGHT_NO_FANOUT,
    reports.daily_weight_per_package: reports_sql.DAILY_WEIGHT,
    reports.daily_weight_no_fanout: reports_sql.DAILY_WEIGHT_NO_FANOUT,
    reports.build_analytical_models: reports_sql.MODEL_SIZES,
    reports.weekly_rank_movement: reports_sql.RANK_MOVEMENT,
    reports.exporter_daily_trend: reports_sql.EXPORTER_TRENDS,
    reports.tariff_moving_average: reports_sql.MOVING_AVERAGES,
    reports.daily_fob_distribution: reports_sql.DAILY_DISTRIBUTION,
    reports.top_exporters_per_tariff: reports_sql.TARIFF_LEADERS,
    reports.monthly_tariff_rollup: reports_sql.MONTHLY_ROLLUP,
    reports.tariff_price_trends: reports_sql.PRICE_TRENDS,
    reports.exporter_scorecard: reports_sql.SCORECARD,
    audits.quality_profile: audits_sql.QUALITY_PROFILE,
    audits.quality_recommendations: audits_sql.QUALITY_FINDINGS,
    audits.quality_report_text: audits_sql.QUALITY_REPORT_TEXT,
    audits.quality_before_zero_fill: audits_sql.PROFILE_BEFORE_FILL,
    audits.monthly_quality_profile: audits_sql.MONTHLY_PROFILE,
    audits.duplicate_raw_rows: audits_sql.DUPLICATE_ROWS,
    audits.zero_fill_audit: audits_sql.ZERO_FILLS,
    audits.reject_patterns: audits_sql.FAULT_PATTERNS,
    audits.late_delivery_restatement: audits_sql.LATE_RESTATEMENT,
    audits.declaration_summary: audits_sql.DECLARATION_SUMMARY,
    audits.package_reconciliation: audits_sql.RECONCILIATION,
    audits.repeated_declaration_ids: audits_sql.REPEATED_IDS,
    audits.declaration_weight_check: audits_sql.WEIGHT_MISMATCHES,
    audits.unit_value_outliers: audits_sql.OUTLIERS,
    batches.invalid_range_requests: batches_sql.INVALID_REQUESTS,
    batches.batch_trend_requests: batches_sql.TREND_ANSWERS,
    batches.batch_ranking_requests: batches_sql.RANKING_ANSWERS,
    batches.batch_weight_requests: batches_sql.WEIGHT_ANSWERS,
    streams.stream_ingest_files: streams_sql.FILE_LEDGER,
    streams.stream_curate_exports: deliveries_sql.CURATED_EXPORTS,
    streams.stream_daily_fob_trend: streams_sql.DAILY_TREND,
    streams.stream_weekly_ranking: streams_sql.WEEKLY_RANKING,
    streams.stream_weight_per_package: streams_sql.DAILY_WEIGHT,
    streams.stream_quality_alerts: streams_sql.COMPLETENESS_ALERTS,
    streams.stream_latest_declarations: streams_sql.LATEST_DECLARATIONS,
    streams.stream_missing_packages: streams_sql.MISSING_PACKAGES,
}

# Run timestamps and recommendation messages are covered by the operator tests.
NON_SQL_COLUMNS = ("hora_lectura_archivo", "hora_procesamiento", "message")

# These fail by design if there is no file to read.
FILE_DEPENDENT_QUERIES = {
    query for query in EQUIVALENT_SQL if query.__module__ == files.__name__
} - {
    files.source_file_audit,
    files.field_position_profile,
    files.migration_differences,
}

CASES = [
    pytest.param(tables, query, id=f"{tables}-{query.__name__}")
    for tables in ("sample", "odd", "empty")
    for query in EQUIVALENT_SQL
    if not (tables == "empty" and query in FILE_DEPENDENT_QUERIES)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since each is too small to use more than one core."""
    input_dirs = {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}

    def compare_with_sql(tables, query):
        session = spark.newSession()
        if tables == "odd":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = query(session, input_dirs[tables]).drop(*NON_SQL_COLUMNS)
        assert_matches_sql(result_df, EQUIVALENT_SQL[query], input_dirs[tables])

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["query"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_query_matches_equivalent_sql(comparisons, tables, query):
    comparisons[tables, query].result()
