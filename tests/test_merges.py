from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from quayside.layouts import EXPORTS, PACKAGES
from quayside.operators import curation, joins, rankings, versions
from quayside.operators.facts import fact_rows
from quayside.plans import merges
from quayside.plans.loading import load_with_narrowed_types
from quayside.plans.ranking_ledger import RankingLedger
from quayside.plans.warehouse import Warehouse
from quayside.queries.shared import model_sizes
from quayside.sources.scratch import stage
from tests.compare import assert_rows_equal, get_executed_plan
from tests.rows import (
    ARRIVAL_TIME,
    create_df,
    item,
    make_package_row,
    raw_item,
    raw_package,
)

LATER_ARRIVAL_TIME = ARRIVAL_TIME + timedelta(40)


@pytest.fixture
def stocked(spark, warehouse):
    rows = [
        item(1, "2025-01-15"),
        item(1, "2025-04-01"),
        item(2, "2025-03-31", exporter=20, fob=3),
    ]
    rows += [item(3, "2024-06-05")] * 2
    warehouse.adopt({EXPORTS: create_df(spark, "stored_exports", rows)})
    warehouse.build_models()
    return warehouse


def contents(warehouse):
    exports_df = warehouse.table(EXPORTS).read()
    assert_rows_equal(fact_rows(warehouse.facts.read()), fact_rows(exports_df))
    assert_rows_equal(
        rankings.format_ranking(warehouse.ranking.read()),
        rankings.weekly_ranking(exports_df),
    )
    return merges.with_provenance(exports_df).select(
        "numeroident", "mes", "fobunitario", "origin"
    )


def list_june_files(warehouse):
    june_dfs = warehouse.table(EXPORTS).read([(2024, 6)]), warehouse.ranking.read(
        [[202423]]
    )
    return [df.inputFiles() for df in june_dfs]


@pytest.mark.parametrize("crashing", ["ranking", "exports"])
def test_failed_upsert_recovers_on_retry(spark, stocked, crash_once, crashing):
    rows = [
        raw_item(fob="5"),
        raw_item(day="05052025", fob="7", at=LATER_ARRIVAL_TIME),
        raw_item("4", fob="9"),
    ]
    raw_df = create_df(
        spark, "raw_exports", [*rows, raw_item("2", day="?", at=LATER_ARRIVAL_TIME)]
    )
    files_before = list_june_files(stocked)
    crash_once(stocked.ranking if crashing == "ranking" else stocked.table(EXPORTS))
    with pytest.raises(OSError, match="simulated"):
        merges.upsert_declarations(stocked, raw_df)

    pending_months = [(2025, 1), (2025, 4), (2025, 5)] if crashing == "exports" else []
    assert merges.upsert_declarations(stocked, raw_df) == pending_months
    assert_rows_equal(
        contents(stocked),
        [(1, 5, 7, "delivery"), (4, 4, 9, "delivery"), (2, 3, 3, "stored")]
        + [(3, 6, 1, "stored")] * 2,
    )
    assert all(files_before) and list_june_files(stocked) == files_before
    assert_rows_equal(stocked.quarantine.read().select("numeroident"), [("2",)])
    assert merges.upsert_declarations(stocked, raw_df) == []


def test_older_delivery_does_not_overwrite_newer_delivery(spark, stocked):
    merges.upsert_declarations(
        stocked,
        create_df(spark, "raw_exports", [raw_item(fob="7", at=LATER_ARRIVAL_TIME)]),
    )
    assert (
        merges.upsert_declarations(
            stocked, create_df(spark, "raw_exports", [raw_item()])
        )
        == []
    )


def test_registered_models_reflect_only_their_own_warehouse(spark, stocked, tmp_path):
    def query_max_fob_values():
        return spark.sql(
            "SELECT (SELECT max(fobunitario) FROM datos_idty), "
            "(SELECT max(average_fob) FROM v_tendencias_diarias), "
            "(SELECT max(total_fob) FROM v_ranking_semanal)"
        )

    reopened_warehouse = Warehouse(spark, stocked.folder)
    merges.upsert_declarations(
        reopened_warehouse, create_df(spark, "raw_exports", [raw_item(fob="99")])
    )
    assert_rows_equal(query_max_fob_values(), [(99, 99, 99)])
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.adopt({EXPORTS: create_df(spark, "stored_exports", [])})
    merges.upsert_declarations(
        other_warehouse, create_df(spark, "raw_exports", [raw_item(fob="500")])
    )
    assert_rows_equal(query_max_fob_values(), [(99, 99, 99)])


def test_model_sizes_uses_single_scan_for_fact_table_and_trend(spark, stocked):
    stocked.adopt(
        {PACKAGES: create_df(spark, "stored_packages", [make_package_row(1)])}
    )
    stocked.register_models()
    scans = re.findall("FileScan.*", get_executed_plan(model_sizes(spark)))
    assert sum("fobunitario" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    ("rows", "facts", "trend"),
    [
        ([], (0, None), (0, None)),
        ([item(fob=None)] * 2, (2, None), (1, None)),
        (
            [item(fob=3)] * 2 + [item(None, fob=None), (None, *item(fob=4)[1:])],
            (4, 10),
            (2, 7),
        ),
    ],
)
def test_model_sizes_counts_duplicates_and_rows_with_nulls(
    spark, warehouse, rows, facts, trend
):
    exports_df = create_df(spark, "stored_exports", rows)
    packages_df = create_df(spark, "stored_packages", [])
    warehouse.adopt({EXPORTS: exports_df, PACKAGES: packages_df})
    warehouse.build_models()
    sizes = {
        name: (count, amount) for name, count, amount in model_sizes(spark).collect()
    }
    assert (sizes["datos_idty"], sizes["v_tendencias_diarias"]) == (facts, trend)


def test_upsert_filters_to_incoming_ids_before_aggregation(
    spark, stocked, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = []

    def spy_stage(df, **metrics):
        plans.append(get_executed_plan(df))
        return stage(df, **metrics)

    monkeypatch.setattr(merges, "stage", spy_stage)
    merges.upsert_declarations(stocked, create_df(spark, "raw_exports", [raw_item()]))
    assert plans[-1].index("partial_max") < plans[-1].index("LeftSemi")


@pytest.fixture
def staged_by_merges(monkeypatch):
    """Record the input files and row count of each DataFrame that a merge stages."""
    calls = []

    def spy_stage(df, **metrics):
        staged = stage(df, **metrics)
        calls.append((set(df.inputFiles()), staged.count))
        return staged

    monkeypatch.setattr(merges, "stage", spy_stage)
    return calls


def test_upsert_resolves_versions_in_one_pass_and_stages_only_conflicts(
    spark, stocked, staged_by_merges
):
    rows = [
        raw_item("1", fob="5"),
        raw_item("4"),
        raw_item("4", fob="7", at=LATER_ARRIVAL_TIME),
    ]
    rows += [
        raw_item("2", at=None),
        raw_item("5", at=None),
        raw_item("5", fob="9"),
        raw_item(None),
    ]
    months = merges.upsert_declarations(
        stocked, create_df(spark, "raw_exports", rows * 2)
    )
    assert months == [(2025, 1), (2025, 4)]
    merged_df = stocked.facts.read().select("numeroident", "fobunitario")
    assert_rows_equal(merged_df, [(1, 5), (2, 3), (3, 1), (3, 1), (4, 7), (5, 9)])
    (curation_inputs, _), (conflict_inputs, conflict_count) = staged_by_merges
    assert (
        curation_inputs
        and not curation_inputs & conflict_inputs
        and conflict_count == 3
    )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_new_packages_are_staged_only_once(
    spark, warehouse, staged_by_merges, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    stored_rows = [
        make_package_row(1, 0.0),
        make_package_row(1, -0.0),
        make_package_row(2, None),
        make_package_row(None),
    ]
    warehouse.adopt({PACKAGES: create_df(spark, "stored_packages", stored_rows)})
    rows = [
        raw_package(declaration_id, count)
        for declaration_id in ("1", "2", "3", None)
        for count in ("-0", None)
    ]
    assert (
        merges.append_new_packages(
            warehouse, create_df(spark, "raw_packages", rows * 2)
        )
        == 2
    )
    packages_df = warehouse.table(PACKAGES).read().select(*PACKAGES.columns)
    assert_rows_equal(
        packages_df, [*stored_rows, make_package_row(2, 0), make_package_row(3, 0)]
    )
    assert [count for _, count in staged_by_merges] == [3, 1]


def test_fact_table_is_built_and_updated_without_shuffle(spark, stocked, monkeypatch):
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, path, *args, **options):
        if path.startswith(stocked.facts.path):
            plans.append(get_executed_plan(writer._df))
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    stocked.build_facts()
    stocked.change_exports(stocked.table(EXPORTS).read([(2024, 6)]), [date(2024, 6, 5)])
    assert ["Exchange" in plan for plan in plans] == [False, False]


def test_large_merge_shuffles_only_conflicting_declarations(
    spark, stocked, monkeypatch
):
    shuffled_ids = {}
    original_spread_join = joins.spread_join

    def spy_spread_join(df, lookup, keys, how):
        shuffled_ids[how] = {
            row.numeroident for row in df.select("numeroident").collect()
        }
        return original_spread_join(df, lookup, keys, how)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "spread_join", spy_spread_join)
    rows = [
        raw_item(fob="5"),
        raw_item("4"),
        raw_item("4", fob="7", at=LATER_ARRIVAL_TIME),
    ]
    raw_df = create_df(spark, "raw_exports", [*rows, raw_item("5", fob="9")])
    merges.upsert_declarations(stocked, raw_df)
    assert (shuffled_ids["left_anti"], shuffled_ids["left"]) == ({1}, {1, 4})
    merged_df = stocked.facts.read().select("numeroident", "fobunitario")
    assert_rows_equal(merged_df, [(1, 5), (2, 3), (3, 1), (3, 1), (4, 7), (5, 9)])


@pytest.mark.parametrize(("fob", "stored_type"), [("7,0", "bigint"), ("7,5", "double")])
def test_merge_widens_narrowed_column_types_only_when_required(
    spark, warehouse, fob, stored_type
):
    rows = [raw_item("1", fob="2"), raw_item("2", "01062024", fob="3", exporter="2,5")]
    load_with_narrowed_types(warehouse, create_df(spark, "raw_exports", rows), EXPORTS)
    merges.upsert_declarations(
        warehouse, create_df(spark, "raw_exports", [raw_item("1", fob=fob)])
    )
    table = warehouse.table(EXPORTS)
    assert (table.types()["fobunitario"], table.types()["pesobrutoitem"]) == (
        stored_type,
        "bigint",
    )
    expected = [(1, 10, float(fob.replace(",", "."))), (2, 2.5, 3)]
    assert_rows_equal(
        table.read().select("numeroident", "nro_exportador", "fobunitario"), expected
    )


@pytest.mark.parametrize("crashing", ["entries", "ranking"])
def test_failed_ledger_update_recovers_on_retry(spark, tmp_path, crash_once, crashing):
    ledger = RankingLedger(spark, str(tmp_path))
    stored_rows = [
        item(1, "2025-01-15"),
        item(1, fob=1e300),
        item(2, fob=3),
        item(3, "2024-06-05"),
    ]
    ledger.start(create_df(spark, "stored_exports", stored_rows))
    files_before = ledger.ranking.read([202423]).inputFiles()
    rows = [
        raw_item("1", "05052025"),
        raw_item("1", exporter="20", fob="7", at=LATER_ARRIVAL_TIME),
    ]
    crash_once(getattr(ledger, crashing))
    with pytest.raises(OSError, match="simulated"):
        ledger.apply_by_month(create_df(spark, "raw_exports", rows))
    for _ in range(2):
        ledger.apply_by_month(create_df(spark, "raw_exports", rows))
    expected = [("2024-23", 1, 10, 1), ("2025-13", 1, 20, 7), ("2025-13", 2, 10, 3)]
    assert_rows_equal(ledger.result(), expected)
    assert ledger.entries.marks()["change"] == 2
    assert files_before and ledger.ranking.read([202423]).inputFiles() == files_before


def test_ranking_catches_up_after_lagging_two_months(spark, tmp_path, crash_once):
    ledger = RankingLedger(spark, str(tmp_path))
    ledger.start(create_df(spark, "stored_exports", []))
    raw_df = create_df(
        spark,
        "raw_exports",
        [raw_item("1", "05052025", fob="2"), raw_item("2", at=LATER_ARRIVAL_TIME)],
    )
    crash_once(ledger.ranking)
    with pytest.raises(OSError, match="simulated"):
        ledger.apply_by_month(raw_df)
    assert (ledger.entries.marks()["change"], ledger.ranking.marks()["change"]) == (
        2,
        0,
    )
    ledger.apply_by_month(raw_df.limit(0))
    assert_rows_equal(
        ledger.result().select("week", "rank"), [("2025-13", 1), ("2025-18", 1)]
    )


def test_upsert_by_month_handles_min_and_max_timestamps(spark, warehouse):
    warehouse.adopt({EXPORTS: create_df(spark, "stored_exports", [])})
    rows = [raw_item("1", at=datetime.min), raw_item("2", at=datetime.max)]
    merges.upsert_by_month(warehouse, create_df(spark, "raw_exports", rows))
    assert_rows_equal(
        warehouse.table(EXPORTS).read().select("numeroident"), [(1,), (2,)]
    )


def test_reload_overwrites_only_requested_months_with_incoming_rows(spark, stocked):
    rows = [raw_item("8", fob="4"), raw_item("9", "01062024"), raw_item("?")]
    files_before = list_june_files(stocked)
    for _ in range(2):
        raw_df = create_df(spark, "raw_exports", rows)
        report = merges.reload_months(stocked, raw_df, [(2025, 3), (2025, 4)])
    assert report == merges.ReloadReport({(2025, 4): 1}, {(2024, 6): 1})
    assert_rows_equal(
        contents(stocked).select("numeroident"), [(1,), (2,), (3,), (3,), (8,)]
    )
    assert list_june_files(stocked) == files_before
    assert stocked.quarantine.read().count() == 1


def test_append_new_packages_is_idempotent(spark, warehouse):
    warehouse.adopt(
        {
            PACKAGES: create_df(
                spark,
                "stored_packages",
                [make_package_row(1, 0), make_package_row(1, 0)],
            )
        }
    )
    rows = [
        raw_package(*row)
        for row in [("1", "-0"), ("1", "2"), ("01", "2.0"), ("?", "1")]
    ]
    raw_df = create_df(spark, "raw_packages", rows)
    assert [merges.append_new_packages(warehouse, raw_df) for _ in range(2)] == [1, 0]
    packages_df = merges.with_provenance(warehouse.table(PACKAGES).read())
    assert_rows_equal(
        packages_df.select("cantidadbulto", "origin"),
        [(0, "stored"), (0, "stored"), (2, "delivery")],
    )
    assert warehouse.quarantine.read().count() == 1


def curate_exports(spark, rows):
    return curation.curate(
        create_df(spark, "raw_exports", rows), EXPORTS, within=["received_at"]
    )


def test_version_is_unchanged_only_if_rows_and_duplicate_counts_match(spark):
    items = [
        item(declaration_id, fob=fob) for declaration_id in (1, 2) for fob in (1, 1, 2)
    ] + [item(3)]
    stored_df = create_df(spark, "stored_exports", items)
    rows = [raw_item("1", fob=fob) for fob in ("2", "1", " 1")]
    rows += [raw_item("2", fob=fob) for fob in ("1", "2", " 2")] + [raw_item("4")]
    assert_rows_equal(
        versions.compare_with_stored(stored_df, curate_exports(spark, rows)),
        [
            (1, "unchanged", 3, 3, 4, 4),
            (2, "changed", 3, 3, 4, 5),
            (4, "new", 0, 1, None, 1),
        ],
    )


def test_version_history_drops_consecutive_duplicates_but_keeps_reverts(spark):
    times = [
        ARRIVAL_TIME + timedelta(minutes=minutes)
        for minutes in (0, 1, 500, 501, 9000, 9001)
    ]
    fob_values = [
        ("1", "3"),
        ("3", "1"),
        ("1", "3,0"),
        ("2", " 2"),
        ("1", "3"),
        ("1", "3"),
    ]
    rows = [
        raw_item(fob=fob, at=time)
        for time, version in zip(times, fob_values)
        for fob in version
    ]
    assert_rows_equal(
        versions.build_version_history(curate_exports(spark, rows)),
        [
            (1, 1, times[0], times[3], 2, 4),
            (1, 2, times[3], times[4], 2, 4),
            (1, 3, times[4], None, 2, 4),
        ],
    )
