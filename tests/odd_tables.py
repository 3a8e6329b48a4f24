"""Generate small input tables that consist mostly of edge cases.

All data, including the corrupted text, is synthetic. Values are sampled from small pools so
that duplicates, ties, sums that cancel to zero and exact boundary values all occur.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from quayside.layouts import EXPORTS, PACKAGES, Layout
from tests.rows import item, make_source_line, make_package_row

DAYS = [
    "2024-12-30",
    "2024-12-31",
    "2025-01-01",
    "2025-01-06",
    "2025-03-30",
    "2025-03-31",
]
DAYS += [
    "2025-04-02",
    "2025-04-09",
    "2025-04-30",
    "2025-05-04",
    "2025-05-05",
    "1900-02-28",
]
CODES = [0, 1_000_000, 1_999_999, 2_000_000, -1, 44_252_020]
AMOUNTS = [0.0, 0.125, 0.5, 1.0, 1.0, 4.0, -4.0, 8.0, 32.0, 1000.25]

DATE_TEXTS = [
    "01042025",
    "1042025",
    "\xa002042025 ",
    "31122024",
    "1012025",
    "30032025",
] * 4
DATE_TEXTS += [
    None,
    " ",
    "31022025",
    "010420251",
    "112025",
    "21091677",
    "2025-04-01",
    "AÑO",
]
ID_TEXTS = [
    "1",
    "1",
    "2",
    "3\t",
    "+4",
    "5.9",
    "6e0",
    "007",
    "-8",
    "9000000000",
    "30",
    "31",
] * 3
ID_TEXTS += [None, "inf", "1,0", "9223372036854775808", 'a;"b"', "Nº1"]
NUMBER_TEXTS = ["1", "1", "2,5", "3.5", "0", "-2", " 4 ", ",5", "1E1"] * 2
NUMBER_TEXTS += [None, " ", "1d", "1e999", "inf", "1.000,5", "7 KG"]

# The first timestamp falls in Chile's DST gap, when clocks skip from 00:00 to 01:00.
FIRST_TIMES = [datetime(2025, 9, 7, 0, 30), datetime(2025, 8, 30, 23, 59, 59, 999_999)]
TIME_STEPS = [
    timedelta(0),
    timedelta(1),
    timedelta(1, microseconds=1),
    timedelta(-1),
    timedelta(3),
]

FILE_NAMES = ["a.txt", "_b c+d.txt", "sub/ñ*[1]{x,y}.txt", "100%~:=.txt", ".hidden"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_arrival_time() -> datetime:
        return choice(FIRST_TIMES) + choice(TIME_STEPS)

    def generate_raw_item() -> tuple:
        return (
            choice(DATE_TEXTS),
            choice(ID_TEXTS),
            *rng.choices(NUMBER_TEXTS, k=5),
            generate_arrival_time(),
        )

    def generate_raw_package() -> tuple:
        return (
            choice(ID_TEXTS),
            choice(DATE_TEXTS),
            choice(NUMBER_TEXTS),
            generate_arrival_time(),
        )

    def generate_stored_item() -> tuple:
        declaration_id = choice([1, rng.randrange(25), rng.randrange(25, 200)])
        amounts = rng.choices(AMOUNTS, k=2)
        return item(
            declaration_id,
            choice(DAYS),
            rng.randrange(14),
            *amounts,
            choice(CODES),
            choice(AMOUNTS),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        redelivered = [
            (*row[:-1], generate_arrival_time()) for row in rng.sample(rows, 10)
        ]
        return rng.sample(rows + redelivered + rows[:10], len(rows) + 20)

    def generate_line_rows(layout: Layout, rows: list[tuple]) -> list[tuple]:
        descriptions = [
            "X",
            '"A;B"',
            '3" PIPE',
            '"SAY ""X"""',
            '"OPEN',
            "A;B",
            "\\",
            "NA",
        ]
        lines = [make_source_line(row, layout, choice(descriptions)) for row in rows]
        lines += [
            "",
            " \t",
            "\xa0",
            ";",
            lines[0][:30],
            lines[1] + ";EXTRA",
            "NULL;#N/A",
            ';"',
        ]
        file_names = [
            f"{name}{layout.source_name}"
            for name in [*FILE_NAMES, "locked", "unlisted"]
        ]
        line_ids = rng.sample(range(-(10**6), 10**6), len(lines))
        return [
            (line_id, choice(file_names), line)
            for line_id, line in zip(line_ids, lines)
        ]

    def generate_request(request_id: int) -> tuple:
        days = [*DAYS, *DAYS, "0001-01-01", "9999-12-31"]
        days += [None, "2025-02-30", " 2025-04-01", "2025-4-1"]
        endpoint = choice(
            ["daily_trend", "weekly_ranking", "average_weight", "DAILY_TREND"]
        )
        return (request_id, endpoint, choice(days), choice(days))

    raw_items = add_duplicates([generate_raw_item() for _ in range(150)])
    raw_packages = add_duplicates([generate_raw_package() for _ in range(25)])
    stored_items = [generate_stored_item() for _ in range(300)]
    return {
        "source_files": [
            (
                f"{name}{layout.source_name}",
                layout.source_name,
                generate_arrival_time(),
                name != "locked",
            )
            for layout in (EXPORTS, PACKAGES)
            for name in [*FILE_NAMES, "locked", "absent"]
        ],
        "export_lines": generate_line_rows(EXPORTS, raw_items),
        "package_lines": generate_line_rows(PACKAGES, raw_packages),
        "raw_exports": raw_items,
        "raw_packages": raw_packages,
        "stored_exports": stored_items + stored_items[:30],
        "stored_packages": [
            make_package_row(rng.randrange(60), choice(AMOUNTS), choice(DAYS))
            for _ in range(80)
        ],
        "range_requests": [generate_request(request_id) for request_id in range(200)],
    }
