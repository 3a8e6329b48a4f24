"""Tests for repairing malformed records. The malformed lines are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from quayside.layouts import EXPORTS, PACKAGES
from quayside.operators.repair import repair_records
from quayside.queries import files, files_sql
from tests.compare import assert_rows_equal, connect_duckdb
from tests.rows import create_df, make_source_line, raw_item, raw_package


def run_repair(spark, layout, lines):
    repaired_df = repair_records(create_df(spark, "export_lines", lines), layout)
    return repaired_df.select("line_id", "repair", *layout.columns)


@pytest.mark.parametrize(
    ("layout", "make_row"), [(EXPORTS, raw_item), (PACKAGES, raw_package)]
)
def test_repair_restores_original_values(spark, layout, make_row):
    rng = random.Random(2)
    lines, expected = [], []
    for i in range(300):
        values = make_row(str(1000 + i))[:-1]
        full_line = make_source_line(values, layout)
        split_offset = rng.randrange(1, full_line.rindex(";") + 1)
        repair_status, fragments = rng.choice(
            [
                ("intact", [make_source_line(values, layout, '"A;B"'), ""]),
                ("rejoined", [full_line[:split_offset], full_line[split_offset:]]),
                ("rejoined", make_source_line(values, layout, '"A;\nB"').split("\n")),
                (
                    "realigned",
                    [
                        make_source_line(
                            values, layout, rng.choice(["A;B", "A; B;C", "A;"])
                        )
                    ],
                ),
                ("long", [full_line + ";0;;ADDED"]),
            ]
        )
        # Large gaps between line IDs put adjacent lines into different blocks.
        first_id, second_id = len(lines) * 30_000, (len(lines) + 1) * 30_000
        lines += [
            (line_id, "a.txt", text)
            for line_id, text in zip((first_id, second_id), fragments)
        ]
        if layout is PACKAGES and len(fragments[0]) < len(values[0]):
            # If a newline splits the leading ID, the second line parses as a complete record.
            expected.append((first_id, "short", values[0][:split_offset], None, None))
            expected.append(
                (second_id, "intact", values[0][split_offset:], *values[1:])
            )
        else:
            expected.append((first_id, repair_status, *values))
    rng.shuffle(lines)
    assert_rows_equal(run_repair(spark, layout, lines), expected)


def test_unescaped_delimiters_are_detected_in_any_text_field(spark):
    text_positions = (4, 10, 25, 26, 52, 63, 73)
    values = ("01042025", "7", "71222", "488,2", "4,56", "12,5", "45378120")
    fields = make_source_line(values).split(";")
    for position in text_positions:
        fields[position] = "WORD"
    malformed_records = [
        [*fields[:i], "TWO; WORDS", *fields[i + 1 :]] for i in text_positions
    ]
    for positions in [(4, 63), (10, 26, 52), (25, 73)]:
        malformed_records.append(
            [field + "; MORE;TEXT" * (i in positions) for i, field in enumerate(fields)]
        )
    lines = [
        (line_id, "a", ";".join(record))
        for line_id, record in enumerate(malformed_records + [fields] * 50)
    ]
    assert_rows_equal(
        run_repair(spark, EXPORTS, lines).drop("line_id"),
        [("realigned", *values)] * len(malformed_records) + [("intact", *values)] * 50,
    )


def test_record_is_rejoined_across_any_number_of_lines(spark):
    rng, texts, expected = random.Random(4), [], []
    for line_count in (3, 4, 7, 60):
        values = raw_item(str(1000 + line_count), fob="12,5")[:-1]
        full_line = make_source_line(values)
        split_offsets = sorted(
            rng.sample(range(2, full_line.rindex(";") + 1), line_count - 1)
        )
        quoted_record = make_source_line(
            values, description='"' + "A;B\n" * (line_count - 1) + '"'
        )
        for fragments in (
            [
                full_line[start:end]
                for start, end in pairwise([0, *split_offsets, None])
            ],
            quoted_record.split("\n"),
        ):
            expected.append((len(texts), "rejoined", *values))
            texts += fragments
    lines = [
        (line_id, "a", text) for line_id, text in enumerate([*texts, "END OF FILE"])
    ]
    expected.append((len(texts), "short", "END OF FILE", *[None] * 6))
    assert_rows_equal(run_repair(spark, EXPORTS, lines), expected)


def test_false_positive_repair_candidates_are_left_unchanged(spark):
    lines = [
        (1, "a", "1;01042025;x"),
        (2, "a", "2;01042025;x;y"),
        (3, "a", "3;01042025;x;y"),
        (4, "b", ";5;z"),
        (5, "b", "4;01042025;x;y;BULK;z;0;;ADDED"),
    ]
    assert_rows_equal(
        run_repair(spark, PACKAGES, lines).select("line_id", "repair", "cantidadbulto"),
        [*((line_id, "short", None) for line_id in range(1, 5)), (5, "long", "BULK")],
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_every_line_belongs_to_exactly_one_record(request, spark, tables):
    dataset_dir = request.getfixturevalue(tables)
    records = files.repair_shifted_records(spark, dataset_dir).collect()
    extract_queries = files_sql.EXTRACTED_EXPORTS, files_sql.EXTRACTED_PACKAGES
    total_lines = sum(
        len(connect_duckdb(dataset_dir).sql(sql)) for sql in extract_queries
    )
    assert sum(record.line_count for record in records) == total_lines
    assert len({(record.source_name, record.line_id) for record in records}) == len(
        records
    )
