"""Tests for incremental ranking ledger updates across multiple monthly batches."""

from __future__ import annotations

import re
from datetime import datetime

from quayside.operators import rankings
from quayside.plans import ranking_ledger
from quayside.plans.ranking_ledger import RankingLedger
from quayside.sources.scratch import stage
from tests.compare import assert_rows_equal, get_executed_plan
from tests.rows import create_df, item, raw_item


def test_ledger_is_not_rescanned_for_each_month(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    ledger = RankingLedger(spark, str(tmp_path))
    scans = []
    ledger.start(create_df(spark, "stored_exports", [item()]))

    def stage_spy(df, **metrics):
        scans.extend(re.findall("FileScan.*", get_executed_plan(df)))
        return stage(df, **metrics)

    monkeypatch.setattr(ranking_ledger, "stage", stage_spy)
    rows = [
        raw_item(fob=str(month), at=datetime(2025, month, 1)) for month in (5, 6, 7)
    ]
    ledger.apply_by_month(create_df(spark, "raw_exports", rows))
    assert_rows_equal(ledger.result(), [("2025-13", 1, 10, 7)])
    assert sum(ledger.entries.path in scan for scan in scans) == 2


def test_only_amended_declarations_and_their_weeks_are_looked_up(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", 1_000_000)
    ledger = RankingLedger(spark, str(tmp_path))
    looked_up_ids = []
    plans = []
    stored_rows = [
        item(1),
        item(1),
        (None, *item(1)[1:]),
        item(None),
        item(2, "2024-06-05"),
    ]
    ledger.start(create_df(spark, "stored_exports", stored_rows))

    def stage_spy(df, **metrics):
        plans.append(get_executed_plan(df))
        if "replaced_in" in df.columns:
            looked_up_ids.extend(row.numeroident for row in df.collect())
        return stage(df, **metrics)

    monkeypatch.setattr(ranking_ledger, "stage", stage_spy)
    rows = [raw_item(declaration_id, fob="10") for declaration_id in "1345"] * 2
    rows += [raw_item("3", fob="100", at=datetime(2025, 5, 2))]
    ledger.apply_by_month(create_df(spark, "raw_exports", rows))
    dated_ranking_df = ledger.result().where("week IS NOT NULL")
    assert_rows_equal(
        dated_ranking_df, [("2024-23", 1, 10, 1), ("2025-13", 1, 10, 131)]
    )
    assert_rows_equal(
        ledger.entries.read().where("week_no IS NULL").select("sign"), [(1,), (-1,)]
    )
    assert sorted(looked_up_ids) == [1, 3]
    assert "GreaterThanOrEqual(week_no,202513)" in plans[-1]


def test_ranking_reflects_latest_versions_after_each_month(
    spark, tmp_path, monkeypatch
):
    ledger = RankingLedger(spark, str(tmp_path))
    snapshots = []
    ledger.start(
        create_df(spark, "stored_exports", [item(1), item(2, exporter=20, fob=2)])
    )
    replace_partitions = ledger.ranking.replace_partitions

    def replace_partitions_spy(*args, **kwargs):
        replace_partitions(*args, **kwargs)
        totals_df = rankings.format_ranking(ledger.ranking.read()).select(
            "nro_exportador", "total_fob"
        )
        snapshots.append(dict(totals_df.collect()))

    monkeypatch.setattr(ledger.ranking, "replace_partitions", replace_partitions_spy)
    applied_row = raw_item("1", fob="3", at=datetime(2025, 11, 15))
    ledger.apply_by_month(create_df(spark, "raw_exports", [applied_row]))
    rows = [
        raw_item("1", fob="4", at=datetime(2025, 10, 1)),
        applied_row,
        raw_item("2", fob="5", exporter="20", at=datetime(2025, 12, 1)),
        raw_item("2", fob="6", exporter="30", at=datetime(2025, 12, 2)),
        raw_item("1", fob="7", at=datetime(2026, 1, 1)),
        raw_item("2", fob="8", exporter="20", at=datetime(2026, 1, 1)),
    ]
    ledger.apply_by_month(create_df(spark, "raw_exports", rows))
    assert snapshots == [{10: 3, 20: 2}, {10: 3, 30: 6}, {10: 7, 20: 8}]


def test_ledger_preserves_duplicate_and_null_semantics(spark, tmp_path):
    ledger = RankingLedger(spark, str(tmp_path))
    null_date_row = (None, *item(1)[1:])
    stored_rows = [item(None, fob=2)] * 2 + [
        item(1, exporter=None),
        item(2, exporter=None),
        null_date_row,
    ]
    ledger.start(create_df(spark, "stored_exports", stored_rows))
    rows = [raw_item("1", fob="5")] * 2 + [
        raw_item("2", fob="9", at=None),
        raw_item(None),
    ]
    ledger.apply_by_month(create_df(spark, "raw_exports", rows))
    dated_ranking_df = ledger.result().where("week IS NOT NULL")
    assert_rows_equal(
        dated_ranking_df, [("2025-13", 1, 10, 9), ("2025-13", 2, None, 1)]
    )
