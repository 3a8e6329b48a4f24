"""Tests for curation and the full refresh. The invalid rows are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from quayside.layouts import EXPORTS, PACKAGES
from quayside.operators import curation, rankings, trends
from quayside.plans.loading import (
    RowCounts,
    load_with_narrowed_types,
    load_source,
    recover_dates,
)
from quayside.plans.refresh import refresh, replace_sources
from quayside.sources.files import NoReadableFilesError
from quayside.sources.tables import MissingTableError
from tests.compare import assert_rows_equal
from tests.rows import (
    create_df,
    item,
    make_source_line,
    make_package_row,
    raw_item,
    raw_package,
    write_lines,
)


@pytest.fixture
def input_dir(tmp_path) -> str:
    input_path = tmp_path / "input"
    duplicate_row = raw_item("1", "31032025", fob="10", weight="6")
    write_lines(
        input_path / "exportaciones" / "march.txt",
        [make_source_line(duplicate_row), make_source_line(raw_item("AÑO"))],
    )
    write_lines(
        input_path / "exportaciones" / "april.txt",
        [
            make_source_line(duplicate_row, description="OTHER"),
            make_source_line(raw_item("2", fob="12,5", weight="9")),
        ],
    )
    packages = [raw_package("1", "2"), raw_package("2", "2"), raw_package("2", day="x")]
    write_lines(
        input_path / "bultos" / "all.txt",
        [make_source_line(row, PACKAGES) for row in packages],
    )
    return str(input_path)


def test_load_classifies_every_row_as_duplicate_valid_or_rejected(spark, warehouse):
    rows = [
        raw_item("100", fob="10.5"),
        raw_item("100", fob="10.5"),
        raw_item("100\t", fob="10.5"),
    ]
    rows += [
        raw_item("105.9", "1042025", "1234,56"),
        raw_item("1e3", fob="1d"),
        raw_item(fob=None),
    ]
    rows += [raw_item(" 7 ", "31022025"), raw_item("ABC"), raw_item(None, None)]
    started_at = datetime.now()
    report = load_source(warehouse, create_df(spark, "raw_exports", rows), EXPORTS)

    assert report.counts == RowCounts(9, 1, 5, 3) and report.replaced
    exports_df = warehouse.table(EXPORTS).read()
    added_columns = ["hora_lectura_archivo", "anio", "mes", "hora_procesamiento"]
    assert exports_df.columns == EXPORTS.columns + added_columns
    assert_rows_equal(
        exports_df.select("numeroident", "fobunitario"),
        [(100, 10.5), (100, 10.5), (105, 1234.56), (1000, 0), (1, 0)],
    )
    ((read_at, year, month, processed_at),) = (
        exports_df.select(*added_columns).distinct().collect()
    )
    assert started_at <= read_at <= processed_at <= datetime.now() and (
        year,
        month,
    ) == (2025, 4)
    assert_rows_equal(
        warehouse.quarantine.read().select("numeroident", "reason"),
        [(" 7 ", "bad_date"), ("ABC", "bad_id"), (None, "bad_date_and_id")],
    )


def test_unparseable_numbers_can_be_left_null(spark):
    raw_df = create_df(spark, "raw_exports", [raw_item(fob="?", exporter="?")])
    curated_df = curation.curate(raw_df, EXPORTS, fill=None)
    assert_rows_equal(
        curated_df.select("fobunitario", "nro_exportador"), [(None, None)]
    )


def test_averages_and_ranking_totals_ignore_null_values(spark):
    rows = [
        raw_item(fob="10"),
        raw_item(fob="?"),
        raw_item(day="02042025", fob="?", exporter="2"),
    ]
    facts_df = curation.curate(
        create_df(spark, "raw_exports", rows), EXPORTS, fill=None
    )
    assert_rows_equal(
        trends.daily_trend(facts_df),
        [("2025-04-01", 10, None), ("2025-04-02", None, None)],
    )
    moving_avg_df = trends.moving_averages(facts_df).select(
        "average_fob", "average_7d", "rows_28d"
    )
    assert_rows_equal(moving_avg_df, [(10, 10, 2), (None, 10, 3)])
    assert_rows_equal(
        rankings.weekly_ranking(facts_df),
        [("2025-13", 1, 10, 10), ("2025-13", 2, 2, None)],
    )


def test_curated_dataframe_supports_self_join_and_union(spark):
    raw_df = create_df(spark, "raw_exports", [raw_item("1"), raw_item("2")])
    curated_df = curation.curate(raw_df, EXPORTS)
    assert curated_df.join(curated_df.select("numeroident"), "numeroident").count() == 2
    assert curated_df.union(curation.curate(raw_df, EXPORTS)).count() == 4


def test_null_filling_preserves_precision_of_large_codes(spark):
    raw_df = create_df(spark, "raw_exports", [raw_item(exporter=str(2**53 + 1))])
    assert curation.curate(raw_df, EXPORTS).first().nro_exportador == 2**53 + 1


def test_type_narrowing_preserves_values(spark, warehouse):
    rows = [raw_item(fob="12,0", weight="1e19", exporter="2,5"), raw_item(fob="1E3")]
    load_with_narrowed_types(warehouse, create_df(spark, "raw_exports", rows), EXPORTS)
    exports_df = (
        warehouse.table(EXPORTS)
        .read()
        .select("fobunitario", "pesobrutoitem", "nro_exportador")
    )
    assert [dtype for _, dtype in exports_df.dtypes] == ["bigint", "double", "double"]
    assert_rows_equal(exports_df, [(12, 1e19, 2.5), (1000, 1, 10)])


def test_unrecoverable_rows_stay_in_quarantine(spark, warehouse):
    items = [
        raw_item(declaration_id, day="?") for declaration_id in ("1", " 2", "3", "x")
    ] + [raw_item("4")]
    packages = [*map(raw_package, ("1", "01", "2")), raw_package("2", day="2042025")]
    raw_dfs = create_df(spark, "raw_exports", items), create_df(
        spark, "raw_packages", packages
    )
    recovered_df = recover_dates(*raw_dfs, warehouse.quarantine)
    assert_rows_equal(
        recovered_df.select("numeroident", "fechaacept"), [(1, date(2025, 4, 1))]
    )
    assert_rows_equal(
        warehouse.quarantine.read().select("numeroident", "fechaacept", "reason"),
        [
            (" 2", "?", "bad_date"),
            ("3", "?", "bad_date"),
            ("x", "?", "bad_date_and_id"),
        ],
    )


def test_refresh_builds_tables_and_views_required_by_queries(
    spark, warehouse, input_dir
):
    with pytest.raises(MissingTableError, match="run a refresh first"):
        warehouse.models()
    file_names = {"exportaciones": ["march.txt", "april.txt", "may.txt"]}
    report = refresh(spark, input_dir, warehouse.folder, file_names)

    assert_rows_equal(
        report.row_accounts(),
        [("exportaciones", 2, 1, 4, 1, 2, 1), ("bultos", 1, 0, 3, 0, 2, 1)],
    )
    assert report.profile.count() == 7
    april_range = ("2025-04-01", "2025-04-30")
    assert_rows_equal(warehouse.daily_trend(*april_range), [("2025-04-01", 12.5, 25)])
    assert_rows_equal(warehouse.average_weight(*april_range), [(4.5,)])
    assert_rows_equal(
        spark.sql("SELECT * FROM V_RANKING_SEMANAL"), [("2025-13", 1, 10, 22.5)]
    )
    assert len(spark.table("datos_idty").columns) == 6


@pytest.mark.parametrize(("multiline", "fob", "rejects"), [(False, 0, 1), (True, 7, 0)])
def test_multiline_option_controls_parsing_of_quoted_newlines(
    spark, warehouse, tmp_path, multiline, fob, rejects
):
    multiline_record = make_source_line(raw_item(fob="7"), description='"TWO\nLINES"')
    write_lines(tmp_path / "exportaciones" / "a.txt", [multiline_record])
    refresh(
        spark, str(tmp_path), warehouse.folder, layouts=[EXPORTS], multiline=multiline
    )
    assert_rows_equal(warehouse.facts.read().select("fobunitario"), [(fob,)])
    assert warehouse.quarantine.read().count() == rejects


def test_refresh_repairs_records_across_input_splits(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    descriptions = ["GOODS"] * 30 + ["ONE\nTWO\nTHREE", "NUTS;BOLTS"] * 3
    lines = [
        make_source_line(raw_item(str(i), fob="7,5"), description=text)
        for i, text in enumerate(descriptions)
    ]
    write_lines(tmp_path / "exportaciones" / "a.txt", lines)
    refresh(spark, str(tmp_path), warehouse.folder, layouts=[EXPORTS], repair=True)
    facts_df = warehouse.facts.read().select("numeroident", "fobunitario")
    assert_rows_equal(facts_df, [(i, 7.5) for i in range(36)])
    assert warehouse.quarantine.read().isEmpty()


def test_failed_refresh_can_be_retried(spark, warehouse, input_dir, crash_once, caplog):
    old_exports_df = create_df(spark, "stored_exports", [item(99, "2020-01-01")])
    warehouse.adopt(
        {
            EXPORTS: old_exports_df,
            PACKAGES: create_df(spark, "stored_packages", [make_package_row(99)]),
        }
    )
    crash_once(warehouse.table(PACKAGES))
    with pytest.raises(OSError, match="simulated"):
        refresh(spark, input_dir, warehouse.folder)
    assert "failed and has to be run again" in caplog.text
    assert_rows_equal(warehouse.table(PACKAGES).read().select("numeroident"), [(99,)])

    refresh(spark, input_dir, warehouse.folder)
    assert_rows_equal(
        warehouse.stored_counts(), [("exportaciones", 2, 1), ("bultos", 2, 1)]
    )
    assert_rows_equal(warehouse.facts.read().select("numeroident"), [(1,), (2,)])


def test_source_without_files_fails_before_any_write(spark, warehouse, input_dir):
    with pytest.raises(NoReadableFilesError, match="bultos"):
        refresh(spark, input_dir, warehouse.folder, {"bultos": ["absent.txt"]})
    assert not warehouse.table(EXPORTS).exists() and not warehouse.quarantine.exists()


def test_all_invalid_load_preserves_table_and_all_valid_load_clears_quarantine(
    spark, warehouse, caplog
):
    warehouse.adopt({EXPORTS: create_df(spark, "stored_exports", [item(), item()])})

    (report,) = replace_sources(
        warehouse, {EXPORTS: create_df(spark, "raw_exports", [raw_item("?")])}
    )
    assert not report.replaced and "left as it was" in caplog.text
    assert_rows_equal(warehouse.stored_counts([EXPORTS]), [("exportaciones", 2, 1)])

    (report,) = replace_sources(
        warehouse, {EXPORTS: create_df(spark, "raw_exports", [raw_item()])}
    )
    assert report.replaced
    assert_rows_equal(warehouse.stored_counts([EXPORTS]), [("exportaciones", 1, 0)])


def test_initial_refresh_without_valid_rows_creates_empty_warehouse(
    spark, warehouse, tmp_path
):
    for source in ("exportaciones", "bultos"):
        write_lines(tmp_path / source / "a.txt", ["heading"])
    report = refresh(spark, str(tmp_path), warehouse.folder)
    assert_rows_equal(
        report.row_accounts().select("valid_rows", "rejected_rows"), [(0, 1), (0, 1)]
    )
    assert (
        report.profile.isEmpty() and warehouse.daily_trend(date.min, date.max).isEmpty()
    )
    assert_rows_equal(warehouse.average_weight(date.min, date.max), [(None,)])
