"""Test queries on small synthetic datasets against hand-calculated expected results."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from quayside.plans.warehouse import Warehouse
from quayside.queries import audits, batches, files, reports, streams
from tests.compare import assert_rows_equal
from tests.rows import (
    ARRIVAL_TIME,
    item,
    make_source_line,
    make_package_row,
    raw_item,
    raw_package,
    write_tables,
)

LATER_ARRIVAL_TIME = ARRIVAL_TIME + timedelta(30)


def april_date(day: int) -> date:
    return date(2025, 4, day)


def make_export_file_tables(*lines: str) -> dict[str, list[tuple]]:
    return {
        "source_files": [("a", "exportaciones", ARRIVAL_TIME, True)],
        "export_lines": [
            (line_number, "a", text) for line_number, text in enumerate(lines)
        ],
    }


def make_request_rows(
    endpoint: str, *date_ranges: tuple[str | None, str | None]
) -> list[tuple]:
    return [
        (request_id, endpoint, *dates) for request_id, dates in enumerate(date_ranges)
    ]


# Maps each query to its input tables, expected rows and an optional filter on the result.
EXAMPLES = {
    # 2024-12-31 and 2025-01-01 fall in the same Monday-to-Sunday week but have different week keys.
    reports.weekly_rank_movement: (
        {
            "stored_exports": [
                item(day="2024-12-31", exporter=1, fob=9),
                item(day="2024-12-31", exporter=2, fob=5),
                item(day="2025-01-01", exporter=2, fob=4.00001),
                item(day="2025-01-05", exporter=3, fob=4),
                item(day="2025-02-03", exporter=1, fob=2),
                item(day="2025-02-03", exporter=3, fob=-1),
            ]
        },
        [
            ("2024-53", 1, 1, 9, None, None),
            ("2024-53", 2, 2, 5, None, None),
            ("2025-00", 1, 2, 4.00001, 2, 1),
            ("2025-00", 1, 3, 4, None, None),
            ("2025-05", 1, 1, 2, None, None),
            ("2025-05", 2, 3, -1, 1, -1),
        ],
    ),
    reports.exporter_daily_trend: (
        {
            "stored_exports": [
                item(day="2024-01-01", exporter=1, fob=2),
                item(day="2024-01-01", exporter=1, fob=6),
                item(day="2025-04-01", exporter=2, fob=0),
                item(day="2025-04-02", exporter=1, fob=5),
                item(day="2025-04-02", exporter=2, fob=3),
            ]
        },
        [
            (1, "2024-01-01", 2, 4, None),
            (1, "2025-04-02", 1, 5, 25),
            (2, "2025-04-01", 1, 0, None),
            (2, "2025-04-02", 1, 3, None),
        ],
    ),
    reports.tariff_moving_average: (
        {
            "stored_exports": [
                item(day=f"2025-04-{day:02}", fob=fob)
                for day, fob in [(1, 1), (1, 3), (7, 8), (8, 4), (28, 9), (29, 3)]
            ]
        },
        [
            (100, april_date(1), 2, 2, 2, 2),
            (100, april_date(7), 8, 4, 4, 3),
            (100, april_date(8), 4, 6, 4, 4),
            (100, april_date(28), 9, 9, 5, 5),
            (100, april_date(29), 3, 6, 6, 4),
        ],
    ),
    reports.daily_fob_distribution: (
        {
            "stored_exports": [
                *(
                    item(fob=f, weight=w)
                    for f, w in zip((0, -4, 1, 2, 4, 9), (5, 5, 3, 0, 0, 1))
                ),
                item(day="2025-04-02", fob=0),
            ]
        },
        [
            (april_date(1), 6, 2, 4, 4, 3, 3, 8.25),
            (april_date(2), 1, 0, 0, None, None, None, None),
        ],
    ),
    reports.top_exporters_per_tariff: (
        {
            "stored_exports": [
                *(item(exporter=n, fob=fob) for n, fob in enumerate([8, 5, 3, 3, 1])),
                item(code=0, fob=-2),
            ]
        },
        [
            (2025, 4, 100, 0, 1, 8, 0.4),
            (2025, 4, 100, 1, 2, 5, 0.25),
            (2025, 4, 100, 2, 3, 3, 0.15),
            (2025, 4, 100, 3, 3, 3, 0.15),
            (2025, 4, 0, 10, 1, -2, None),
        ],
    ),
    reports.monthly_tariff_rollup: (
        {
            "stored_exports": [
                item(1, code=8_061_000, fob=2),
                item(1, code=8_999_999, fob=3, exporter=0),
                item(1, "2025-03-31", code=0, fob=4, weight=5),
            ]
        },
        [
            ("code", "2025-04", "8061000", 1, 1, 1, 2, 1),
            ("code", "2025-04", "8999999", 1, 1, 1, 3, 1),
            ("code", "2025-03", "0", 1, 1, 1, 4, 5),
            ("chapter", "2025-04", "8", 2, 1, 2, 5, 2),
            ("chapter", "2025-03", "0", 1, 1, 1, 4, 5),
            ("month", "2025-04", "all", 2, 1, 2, 5, 2),
            ("month", "2025-03", "all", 1, 1, 1, 4, 5),
            ("year", "2025", "all", 3, 1, 2, 9, 7),
            ("total", "all", "all", 3, 1, 2, 9, 7),
        ],
    ),
    reports.tariff_price_trends: (
        {
            "stored_exports": [
                *[item(day="2024-04-01", fob=2), item(fob=8)] * 5,
                item(fob=0),
                *[item(code=200)] * 10,
                *(item(day=f"2025-04-0{day}", code=300) for day in range(1, 10)),
            ]
        },
        [(100, 10, math.log(4), 4)],
    ),
    reports.exporter_scorecard: (
        {
            "stored_exports": [
                item(1, exporter=1, fob=2, weight=6, code=200),
                item(2, "2025-04-07", exporter=1, fob=4, weight=3),
                item(3, exporter=2, fob=9),
                item(3, "2025-04-08", exporter=2, fob=5),
            ],
            "stored_packages": [
                make_package_row(1, 1),
                make_package_row(1, 2),
                make_package_row(2, 2),
            ],
        },
        [
            (1, april_date(1), april_date(7), 2, 3, 2, 2, 100, 3),
            (2, april_date(1), april_date(8), 1, 7, 2, 1, 100, None),
        ],
    ),
    audits.quality_before_zero_fill: (
        {
            "raw_packages": [
                *(
                    raw_package("1", "2", at=ts)
                    for ts in (ARRIVAL_TIME, LATER_ARRIVAL_TIME)
                ),
                raw_package(" 1", "x", "01042024"),
                raw_package("3", None, "31022025"),
            ]
        },
        [
            ("bultos", "numeroident", 3, 3, 2, 100, 66.67, None, None, False),
            (
                "bultos",
                "fechaacept",
                3,
                2,
                2,
                66.67,
                66.67,
                "percentage_in_2025",
                33.33,
                True,
            ),
            ("bultos", "cantidadbulto", 3, 1, 1, 33.33, 33.33, None, None, True),
        ],
    ),
    # 1/32 is 3.125% and 31/32 is 96.875%; both use half-even rounding.
    audits.monthly_quality_profile: (
        {
            "stored_packages": [
                make_package_row(1, 5),
                *[make_package_row(1, 0)] * 31,
                make_package_row(0, 1, "2052-01-01"),
            ]
        },
        [
            ("stored_packages", 2025, 4, "numeroident", 32, 1, 0, 3.12, 0),
            ("stored_packages", 2025, 4, "cantidadbulto", 32, 2, 31, 6.25, 96.88),
            ("stored_packages", 2052, 1, "numeroident", 1, 1, 1, 100, 100),
            ("stored_packages", 2052, 1, "cantidadbulto", 1, 1, 0, 100, 0),
        ],
    ),
    audits.duplicate_raw_rows: (
        {
            "raw_exports": [
                *(
                    raw_item(None, at=ts)
                    for ts in (ARRIVAL_TIME, ARRIVAL_TIME, LATER_ARRIVAL_TIME)
                ),
                *map(raw_item, ("1", "1 ")),
            ]
        },
        [(*raw_item(None)[:-1], 3, 2, ARRIVAL_TIME, LATER_ARRIVAL_TIME)],
    ),
    audits.zero_fill_audit: (
        {
            "raw_exports": [
                *(
                    raw_item(fob=t, exporter=t)
                    for t in (None, " ", "1d", "0,4", "-2", "1e30")
                ),
                raw_item("no id"),
            ]
        },
        [("nro_exportador", 2, 2, 1, 1, 0), ("fobunitario", 2, 1, 0, 1, 2)],
        "column_name IN ('nro_exportador', 'fobunitario')",
    ),
    audits.reject_patterns: (
        {
            "raw_exports": [
                raw_item("Año 12x", "2025-04-02"),
                raw_item(None, " 2025-04-01"),
            ]
            * 2,
            "raw_packages": [raw_package(day=" "), raw_package()],
        },
        [
            ("exportaciones", "fechaacept", "9999-99-99", 2, "2025-04-01"),
            ("exportaciones", "numeroident", "AñA 99A", 1, "Año 12x"),
            ("exportaciones", "numeroident", "(empty)", 1, None),
            ("bultos", "fechaacept", "(empty)", 1, None),
        ],
    ),
    audits.late_delivery_restatement: (
        {
            "raw_exports": [
                *(
                    raw_item(fob="2", at=ts)
                    for ts in (datetime(2025, 4, 3, 23, 59), LATER_ARRIVAL_TIME)
                ),
                raw_item(fob="8", at=datetime(2025, 4, 4)),
                raw_item(day="02042025", at=datetime(2025, 4, 1)),
                raw_item(day="03042025", at=datetime(2025, 4, 13)),
            ]
        },
        [
            (april_date(1), 2, 1, 3, 2, 5),
            (april_date(2), 1, 0, -1, 1, 1),
            (april_date(3), 1, 1, 10, None, 1),
        ],
    ),
    audits.declaration_summary: (
        {
            "stored_exports": [
                item(1, "2025-04-02", exporter=0, fob=2, weight=4, code=0),
                *[item(1, exporter=7, fob=3, weight=4)] * 2,
                item(2, exporter=0),
                item(3),
            ],
            "stored_packages": [
                make_package_row(1, 1),
                make_package_row(1, 2, "2020-01-01"),
                make_package_row(2, 0),
            ],
        },
        [
            (1, april_date(1), 7, 3, 1, 8, 12, 2, 3, 4),
            (2, april_date(1), 0, 1, 1, 1, 1, 1, 0, None),
            (3, april_date(1), 10, 1, 1, 1, 1, 0, None, None),
        ],
    ),
    audits.package_reconciliation: (
        {
            "stored_exports": [
                item(1),
                item(2, weight=5),
                item(4),
                item(4, "2025-04-02"),
            ],
            "stored_packages": [
                make_package_row(1),
                make_package_row(1),
                make_package_row(3, 6),
                make_package_row(4, 2),
            ],
        },
        [
            (2, "no_packages", 1, 0, 5, None),
            (3, "no_exports", 0, 1, None, 6),
            (4, "dates_differ", 2, 1, 2, 2),
        ],
    ),
    audits.repeated_declaration_ids: (
        {
            "stored_exports": [
                *map(item, (1, 1, 2, 2, 3, 4)),
                item(1, total=5),
                item(3, fob=2),
            ]
        },
        [
            (1, 3, 2, 2, "conflict"),
            (2, 2, 1, 1, "repeated_rows"),
            (3, 2, 2, 1, "several_items"),
        ],
    ),
    # The middle two of the ten positive values are 8 and 9. 1 and 64 are exactly on the outlier bounds.
    audits.unit_value_outliers: (
        {
            "stored_exports": [
                *(
                    item(fob=fob)
                    for fob in (0, 0.99, 1, 8, 8, 8, 9, 9, 64, 64.01, 64.01)
                ),
                *(item(fob=fob, code=200) for fob in [1] * 8 + [1000]),
            ]
        },
        [
            (april_date(1), 1, 10, 100, 0.99, 8, "low"),
            *[(april_date(1), 1, 10, 100, 64.01, 8, "high")] * 2,
        ],
    ),
    files.source_file_audit: (
        {
            "source_files": [
                (name, "bultos", ARRIVAL_TIME, name != "b") for name in "abc"
            ],
            "package_lines": [
                *(
                    (n, "a", text)
                    for n, text in enumerate(["1;2;3;4;5", " \t", '1;"2;3";4;5'])
                ),
                (8, "b", "1"),
            ],
            "export_lines": [(1, "a", "1")],
        },
        [
            ("bultos", "a", "read", 3, 1, 1, 5),
            ("bultos", "b", "unreadable", None, None, None, None),
            ("bultos", "c", "missing", None, None, None, None),
            ("exportaciones", "a", "unlisted", None, None, None, None),
        ],
    ),
    files.field_position_profile: (
        make_export_file_tables("1042025;NA;", '" 1,5";a', "x;A", "", "x"),
        [(0, 4, 4, 3, 1, 2, 7), (1, 3, 2, 2, 0, 0, 1), (2, 1, 0, 0, 0, 0, None)],
    ),
    # The legacy loader swaps exporter with total weight and FOB with tariff code, and misparses decimal commas.
    files.migration_differences: (
        make_export_file_tables(
            *(
                make_source_line(raw_item(fob="2,5", weight="1,5"), description=text)
                for text in "AB"
            ),
            make_source_line(raw_item(fob="100")),
            make_source_line(raw_item("no id")),
        ),
        [
            ("nro_exportador", 2, 2, 2, 0, 2, 0),
            ("pesobrutototal", 2, 2, 0, 2, 0, 2),
            ("fobunitario", 2, 1, 0, 0, 0, 0),
            ("pesobrutoitem", 2, 1, 1, 0, 1, 0),
            ("codigoarancel", 2, 1, 1, 0, 1, 0),
        ],
    ),
    batches.invalid_range_requests: (
        {
            "range_requests": [
                (1, "daily_trend", "2025-04-30", "2025-04-01"),
                (2, "DAILY_TREND", "2025-04-01", "2025-04-30"),
                (3, "average_weight", " 2025-04-01", None),
                (4, "other", "2025-04-01", "2025-02-30"),
            ]
        },
        [
            (2, "DAILY_TREND", "2025-04-01", "2025-04-30", "unknown_endpoint"),
            (3, "average_weight", " 2025-04-01", None, "bad_start_date,bad_end_date"),
            (4, "other", "2025-04-01", "2025-02-30", "unknown_endpoint,bad_end_date"),
        ],
    ),
    batches.batch_trend_requests: (
        {
            "stored_exports": [
                item(day="2025-01-01", fob=4),
                item(fob=5),
                item(day="2025-04-02"),
            ],
            "range_requests": make_request_rows(
                "daily_trend",
                ("2025-04-01", "2025-04-02"),
                ("0001-01-01", "2025-01-01"),
                ("2025-04-02", "2025-04-01"),
                ("2025-4-1", "2025-04-02"),
            ),
        },
        [
            (0, "2025-04-01", 5, 25),
            (0, "2025-04-02", 1, -80),
            (1, "2025-01-01", 4, None),
        ],
    ),
    # Two exporters tie for tenth place. A reversed date range within one week still selects that week.
    batches.batch_ranking_requests: (
        {
            "stored_exports": [
                *(
                    item(day="2025-01-05", exporter=n, fob=20 - n)
                    for n in (*range(1, 11), 12)
                ),
                item(day="2025-01-01", exporter=11, fob=10),
                item(day="2024-12-31", exporter=1, fob=99),
            ],
            "range_requests": make_request_rows(
                "weekly_ranking",
                ("2025-01-03", "2025-01-02"),
                ("2025-01-01", "2024-12-31"),
            ),
        },
        [
            *((0, "2025-00", n, n, 20 - n) for n in range(1, 11)),
            (0, "2025-00", 10, 11, 10),
        ],
    ),
    batches.batch_weight_requests: (
        {
            "stored_exports": [
                item(1, weight=6),
                item(2, "2025-04-02", weight=10),
                item(3, "2025-04-03"),
            ],
            "stored_packages": [
                make_package_row(1, 1),
                make_package_row(1, 2),
                make_package_row(2, 1),
                make_package_row(3, 0),
            ],
            "range_requests": make_request_rows(
                "average_weight",
                ("2025-04-01", "2025-04-03"),
                ("2025-04-03", "2025-04-01"),
                ("2025-04-01", None),
            ),
        },
        [(0, 2, 7), (1, 0, None)],
    ),
    streams.stream_curate_exports: (
        {
            "raw_exports": [
                raw_item(),
                raw_item(at=LATER_ARRIVAL_TIME),
                raw_item(" 1.9", fob="?", at=LATER_ARRIVAL_TIME),
            ]
        },
        [
            (april_date(1), 1, 10, 0, 1, 1, 100, 2025, 4),
            (april_date(1), 1, 10, 0, 0, 1, 100, 2025, 4),
        ],
    ),
    streams.stream_daily_fob_trend: (
        {
            "raw_exports": [
                *(
                    raw_item(fob="2", at=ts)
                    for ts in (ARRIVAL_TIME, LATER_ARRIVAL_TIME)
                ),
                raw_item(day="03042025", fob="5"),
                raw_item(fob="6", at=LATER_ARRIVAL_TIME),
            ]
        },
        [("2025-04-01", 4, None), ("2025-04-03", 5, 25)],
    ),
    streams.stream_weekly_ranking: (
        {
            "raw_exports": [
                *(
                    raw_item(exporter="1", fob="5", at=ts)
                    for ts in (ARRIVAL_TIME, LATER_ARRIVAL_TIME)
                ),
                raw_item(exporter="2", fob="2"),
                raw_item(exporter="3", fob="4"),
                raw_item(day="06042025", exporter="2", fob="3", at=LATER_ARRIVAL_TIME),
            ]
        },
        [("2025-13", 1, 1, 5), ("2025-13", 1, 2, 5), ("2025-13", 3, 3, 4)],
    ),
    streams.stream_weight_per_package: (
        {
            "raw_exports": [
                raw_item(weight="6"),
                raw_item(weight="3", at=LATER_ARRIVAL_TIME),
                raw_item("2", "02042025", at=LATER_ARRIVAL_TIME),
                raw_item("3", "03042025"),
            ],
            "raw_packages": [
                *(
                    raw_package(count="1", at=ts)
                    for ts in (ARRIVAL_TIME, LATER_ARRIVAL_TIME)
                ),
                raw_package(count="2", at=LATER_ARRIVAL_TIME),
                raw_package("2", "0"),
            ],
        },
        [(april_date(1), 4, 3), (april_date(2), 1, None)],
    ),
    # 49/50 is exactly 98% completeness, which does not trigger an alert.
    streams.stream_quality_alerts: (
        {
            "raw_exports": [
                *[raw_item()] * 49,
                raw_item(fob="?"),
                *[raw_item(at=LATER_ARRIVAL_TIME)] * 2,
                raw_item(day=None, at=LATER_ARRIVAL_TIME),
            ]
        },
        [(LATER_ARRIVAL_TIME.date(), "fechaacept", 3, 2, 66.67)],
    ),
    streams.stream_latest_declarations: (
        {
            "raw_exports": [
                raw_item(fob="2"),
                *(
                    raw_item(fob=fob, weight="4", at=LATER_ARRIVAL_TIME)
                    for fob in ("2", "2", "3")
                ),
                raw_item("2"),
                raw_item("2", day="?", at=LATER_ARRIVAL_TIME),
            ]
        },
        [(1, 2, LATER_ARRIVAL_TIME, 2, 5, 8), (2, 1, ARRIVAL_TIME, 1, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each is too small to use more than one core."""

    def run_example(query, data_dir):
        tables, _, *filters = EXAMPLES[query]
        result_df = query(spark.newSession(), write_tables(data_dir, tables))
        return (result_df.where(*filters) if filters else result_df).collect()

    queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.originalname == "test_worked_example"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(run_example, query, tmp_path_factory.mktemp("example"))
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_worked_example(results, query):
    assert_rows_equal(results[query].result(), EXAMPLES[query][1])


def test_endpoint_quarantines_only_its_own_invalid_requests(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "temporary", lambda spark: warehouse)
    requests = make_request_rows(
        "daily_trend", ("2025-04-01", "2025-04-02"), ("2025-04-01 ", "2025-04-02")
    )
    tables = {"range_requests": [*requests, (9, "average_weight", None, None)]}
    batches.batch_trend_requests(spark, write_tables(tmp_path, tables))
    quarantined_df = warehouse.report("invalid_daily_trend_requests").read()
    assert_rows_equal(quarantined_df, [(*requests[1], "bad_start_date")])
