"""Tests for reading delimited files. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import itertools
import random
import re
from dataclasses import replace

import pytest

from quayside.layouts import EXPORTS, LEGACY_EXPORTS, PACKAGES
from quayside.queries.files import extract_multiline_exports
from quayside.sources.archive import LineArchive
from quayside.sources.files import NoReadableFilesError, check_files, extract
from quayside.sources.multiline import extract_multiline, read_multiline_records
from quayside.sources.storage import Storage
from tests import brute_force
from tests.compare import assert_rows_equal, connect_duckdb
from tests.rows import ARRIVAL_TIME, create_df, write_lines


def test_fields_are_mapped_by_declared_or_ascending_position(spark, tmp_path):
    paths = [write_lines(tmp_path / "a.txt", [";".join(map(str, range(67)))])]
    assert_rows_equal(
        extract(spark, paths, EXPORTS), [("0", "1", "28", "24", "66", "65", "64")]
    )
    assert_rows_equal(
        extract(spark, paths, LEGACY_EXPORTS),
        [("0", "1", "24", "28", "64", "65", "66")],
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_extract_handles_ragged_quoted_and_blank_lines(spark, tmp_path, ending):
    cases = {
        "1;2;x;y;3;z;extra;extra": ("1", "2", "3"),
        "short": ("short", None, None),
        '"a;b";"say ""hi""";;3" pipe;Ñÿ': ("a;b", 'say "hi"', "Ñÿ"),
        ' NA ;NA;;;"NULL"': (" NA ", None, None),
        r'back\;"never closed;;;5': ("back\\", "never closed;;;5", None),
        '#1;"': ("#1", None, None),
        "\xa0": ("\xa0", None, None),
        "\x0c": ("\x0c", None, None),
        " ñ": (" ñ", None, None),
        ";": (None, None, None),
    }
    path = write_lines(tmp_path / "a.txt", ["", *cases, " \t ", "short"], ending)
    assert_rows_equal(
        extract(spark, [path], PACKAGES), [*cases.values(), cases["short"]]
    )


def test_extract_supports_custom_separator_encoding_and_compression(spark, tmp_path):
    path = tmp_path / "a.txt.gz"
    path.write_bytes(gzip.compress('1;2|"€|"|||5\n'.encode()))
    layout = replace(PACKAGES, separator="|", encoding="UTF-8")
    assert_rows_equal(extract(spark, [str(path)], layout), [("1;2", "€|", "5")])


def test_missing_and_unreadable_files_are_skipped_and_reported(spark, tmp_path, caplog):
    readable = write_lines(tmp_path / "day [1]*.txt", ["1"])
    empty = write_lines(tmp_path / "empty.txt", [])
    missing = str(tmp_path / "absent.txt")
    unreadable = tmp_path / "locked.txt"
    unreadable.mkdir()
    paths = [readable, empty, missing, str(unreadable)]

    result = check_files(spark, paths, PACKAGES)
    assert (result.readable, result.missing, result.unreadable) == (
        [readable],
        [empty, missing],
        paths[3:],
    )
    assert (
        "missing file " + missing in caplog.text
        and f"unreadable file {unreadable}" in caplog.text
    )
    assert_rows_equal(extract(spark, paths, PACKAGES), [("1", None, None)])
    with pytest.raises(NoReadableFilesError, match="2 missing, 1 unreadable"):
        extract(spark, paths[1:], PACKAGES)


def test_readable_files_are_not_opened_on_driver(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Storage, "try_reading", lambda storage, path: pytest.fail(path))
    line_by_file = {
        "a b+%.txt": "01042025;1",
        "c": "1;01042025",
        "d": '"open',
        "e/part-0": "ÿþ",
    }
    for name, text in line_by_file.items():
        write_lines(tmp_path / name, [text] * 3)
    paths = [str(tmp_path / name.split("/")[0]) for name in line_by_file]
    assert check_files(spark, paths, PACKAGES).readable == paths


def test_open_failure_skips_file_and_logs_cause(spark, tmp_path, caplog):
    (tmp_path / "damaged.txt" / "part-0").mkdir(parents=True)
    paths = [write_lines(tmp_path / "a.txt", ["1"]), str(tmp_path / "damaged.txt")]
    assert check_files(spark, paths, PACKAGES).unreadable == paths[1:]
    assert "FileNotFoundException" in caplog.text


def test_file_ignored_by_spark_is_reported_unreadable(spark, tmp_path):
    paths = [write_lines(tmp_path / name, ["1"]) for name in ("a.txt", "_b.txt")]
    assert check_files(spark, paths, PACKAGES).unreadable == paths[1:]


def test_ordered_restore_preserves_bytes_and_line_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [f"línea {i};ÿ" if i % 7 else "" for i in range(300)]
    lines = [(3 * i, "a.txt", text) for i, text in enumerate(texts)]
    random.Random(1).shuffle(lines)
    catalog_df = create_df(
        spark, "source_files", [("a.txt", "bultos", ARRIVAL_TIME, True)]
    )
    archive = LineArchive(
        PACKAGES, catalog_df, create_df(spark, "package_lines", lines)
    )

    (name,) = archive.restore(str(tmp_path / "in"), keep_order=True)
    part_files = sorted((tmp_path / "in" / name).glob("part-*"))
    assert len(part_files) > 1
    content = b"".join(part.read_bytes() for part in part_files)
    assert content == "\n".join([*texts, ""]).encode("latin-1")


def test_unordered_restore_compresses_files_and_preserves_all_rows(spark, tmp_path):
    lines = [(i, "a.txt", ";".join([f"ñ{i}"] * 40)) for i in range(500)]
    catalog_df = create_df(
        spark, "source_files", [("a.txt", "bultos", ARRIVAL_TIME, True)]
    )
    archive = LineArchive(
        PACKAGES, catalog_df, create_df(spark, "package_lines", lines)
    )

    (name,) = archive.restore(str(tmp_path / "in"))
    compressed_size = sum(
        part.stat().st_size for part in (tmp_path / "in" / name).glob("part-*")
    )
    assert compressed_size < sum(len(text) for _, _, text in lines) / 2
    extracted_df = extract(spark, [str(tmp_path / "in" / name)], PACKAGES)
    assert_rows_equal(extracted_df, [(f"ñ{i}",) * 3 for i in range(500)])


def test_quoted_fields_span_lines_but_not_files(spark, tmp_path):
    write_lines(
        tmp_path / "a b+.txt", ['1;"x', "", 'y""";;"p', 'q";5', " ", '2;"open', "3;4"]
    )
    write_lines(tmp_path / "c.txt", ['3";4'])
    assert_rows_equal(
        extract_multiline(
            spark, str(tmp_path), ["a b+.txt", "c.txt", "absent"], PACKAGES
        ),
        [
            ("a b+.txt", "1", 'x\n\ny"', "5"),
            ("a b+.txt", "2", "open\n3;4", None),
            ("c.txt", '3"', "4", None),
        ],
    )


def test_multiline_records_span_input_splits_and_part_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 150)
    rng = random.Random(3)
    tokens = ['"', '""', ";", ";", ";", "a", "NA", " ", ';"', '";']
    lines_by_file = {
        name: ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(400)]
        for name in ("whole.txt", "parts")
    }
    lines_by_file["long.txt"] = ['1;"', *["no quotes here"] * 60, '";;;5']
    write_lines(tmp_path / "whole.txt", lines_by_file["whole.txt"])
    write_lines(tmp_path / "long.txt", lines_by_file["long.txt"])
    for i in range(20):
        write_lines(
            tmp_path / "parts" / f"part-{i}", lines_by_file["parts"][20 * i :][:20]
        )

    expected = [
        (name, *record)
        for name, lines in lines_by_file.items()
        for record in brute_force.parse_multiline_records(lines, PACKAGES)
    ]
    assert_rows_equal(
        extract_multiline(spark, str(tmp_path), lines_by_file, PACKAGES), expected
    )


def test_raw_line_text_is_pruned_before_any_shuffle(spark, tmp_path, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    paths = [write_lines(tmp_path / "a.txt", ["1;2", '3;"x', 'y"'])]
    read_multiline_records.__wrapped__(spark, str(tmp_path), paths, PACKAGES).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "line_text" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_multiline_query_matches_csv_module(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    lines = connect_duckdb(input_dir).sql(
        """SELECT file_name, line_text FROM export_lines JOIN source_files USING (file_name)
        WHERE readable AND source_name = 'exportaciones' ORDER BY file_name, line_id"""
    )
    expected = [
        (name, *record)
        for name, rows in itertools.groupby(lines.fetchall(), lambda row: row[0])
        for record in brute_force.parse_multiline_records(
            (text for _, text in rows), EXPORTS
        )
    ]
    assert_rows_equal(extract_multiline_exports(spark, input_dir), expected)


def test_layout_requires_valid_separator_and_date_and_id_fields():
    with pytest.raises(ValueError, match="cannot separate"):
        replace(PACKAGES, separator='"')
    with pytest.raises(ValueError, match="one date field and one id field"):
        replace(PACKAGES, fields=PACKAGES.fields[1:])
