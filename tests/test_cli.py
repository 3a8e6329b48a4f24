from __future__ import annotations

import json
from dataclasses import replace

import pytest

from quayside.cli import main
from quayside.layouts import PACKAGES
from tests.rows import (
    make_source_line,
    raw_item,
    raw_package,
    write_lines,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output records."""

    def run_command(*args) -> list[dict]:
        output_dir = tmp_path_factory.mktemp("command") / "result"
        assert (
            main([*map(str, args), "--output", str(output_dir), "--format", "json"])
            == 0
        )
        lines = "".join(
            part.read_text() for part in output_dir.glob("part-*")
        ).splitlines()
        return [json.loads(line) for line in lines]

    return run_command


def test_load_and_query_end_to_end(run, tmp_path):
    write_lines(
        tmp_path / "exportaciones" / "a.txt",
        [make_source_line(raw_item(fob="2,5", weight="6")), "?"],
    )
    write_lines(
        tmp_path / "bultos" / "a.txt",
        [make_source_line(raw_package(count=n), PACKAGES) for n in "12"],
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    date_range = ("2025-04-01", "2025-04-30")

    load_stats = run("refresh", "--input", tmp_path, *warehouse_args)
    assert sorted(row["valid_rows"] for row in load_stats) == [1, 2]
    assert run("trend", *warehouse_args, *date_range) == [
        {"period": "2025-04-01", "average_fob": 2.5, "change_from_previous": None}
    ]
    assert run("weight", *warehouse_args, *date_range) == [
        {"average_weight_per_bulto": 4}
    ]
    assert run("weight", *warehouse_args, *date_range, "--no-fanout") == [
        {"average_weight_per_bulto": 2}
    ]
    assert {row["completeness"] for row in run("quality", *warehouse_args)} == {
        "100.00%"
    }
    assert [row["fechaacept"] for row in run("rejects", *warehouse_args)] == ["?"]

    write_parquet(tmp_path / "delivery.parquet", "raw_exports", [raw_item(fob="9")])
    run("merge", *warehouse_args, "--exports", tmp_path / "delivery.parquet")
    assert [
        row["total_fob"] for row in run("ranking", *warehouse_args, *date_range)
    ] == [9]
    run("reload", "--input", tmp_path, *warehouse_args, "--months", "2025-04")
    assert run("sql", *warehouse_args, "SELECT fobunitario FROM exportaciones") == [
        {"fobunitario": 2.5}
    ]


def test_refresh_from_flat_directory_with_custom_config(run, tmp_path):
    pipe_layout = replace(PACKAGES.configured({"cantidadbulto": 5}), separator="|")
    write_lines(
        tmp_path / "items.txt",
        [make_source_line(raw_item(weight="6,0", exporter="1e30"))],
    )
    write_lines(
        tmp_path / "packages.txt",
        [make_source_line(raw_package(count="1,5"), pipe_layout)],
    )
    write_lines(tmp_path / "unlisted.txt", [make_source_line(raw_item("2"))])
    packages_config = {
        "separator": "|",
        "decimal_mark": ",",
        "positions": {"cantidadbulto": 5},
    }
    sources_config = {
        "exportaciones": {"files": ["items.txt"]},
        "bultos": {"files": ["packages.txt"], **packages_config},
    }
    (tmp_path / "sources.json").write_text(json.dumps(sources_config))
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    options = ("--flat", "--narrow", "--config", tmp_path / "sources.json")

    run("refresh", "--input", tmp_path, *options, *warehouse_args)
    statement = """
        SELECT typeof(e.pesobrutoitem) AS narrow, f.nro_exportador AS exporter,
            average_weight_per_bulto AS ratio
        FROM exportaciones e, datos_idty f, v_peso_promedio_bulto"""
    assert run("sql", *warehouse_args, statement) == [
        {"narrow": "bigint", "exporter": 0, "ratio": 4}
    ]

    write_parquet(tmp_path / "delivery.parquet", "raw_packages", [raw_package("2")])
    run("merge", *warehouse_args, "--packages", tmp_path / "delivery.parquet")
    assert len(run("compact", "bultos", *warehouse_args)) == 2
    folders = [
        row
        for row in run("folders", *warehouse_args)
        if row["table"] == PACKAGES.table_name
    ]
    assert sorted(row["state"] for row in folders) == [
        "current",
        "superseded",
        "superseded",
    ]


def test_ingest_and_predefined_queries(run, tmp_path, data_dir):
    write_lines(
        tmp_path / "inbox" / "a.txt", [make_source_line(raw_package(), PACKAGES)]
    )
    dir_args = ("--inbox", tmp_path / "inbox", "--landing", tmp_path / "landing")
    (entry,) = run("ingest", "bultos", *dir_args)
    assert (entry["file_name"], entry["valid_rows"]) == ("a.txt", 1)
    assert len(run("query", "quality_profile", "--data", data_dir)) == 7


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert (
        "\ndaily_fob_trend: Each day's mean unit FOB value" in capsys.readouterr().out
    )


def test_query_before_first_refresh_fails_with_helpful_error(spark, tmp_path, capsys):
    assert (
        main(["trend", "--warehouse", str(tmp_path), "2025-04-01", "2025-04-30"]) == 1
    )
    assert "run a refresh first" in capsys.readouterr().err
