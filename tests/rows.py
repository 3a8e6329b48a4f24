"""Build small test inputs. All declarations, exporters and amounts in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import EXPORTS, Layout
from quayside.sources.dataset import SCHEMAS

ARRIVAL_TIME = datetime(2025, 5, 1, 12)

_DESCRIPTION_POSITIONS = {"exportaciones": 63, "bultos": 3}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode("latin-1"))
    return str(path)


def item(
    ident=1, day="2025-04-01", exporter=10, fob=1.0, weight=1.0, code=100, total=0.0
) -> tuple:
    """Build a ``stored_exports`` row."""
    return (date.fromisoformat(day), ident, exporter, total, fob, weight, code)


def make_package_row(ident=1, count=1.0, day="2025-04-01") -> tuple:
    """Build a ``stored_packages`` row."""
    return (ident, date.fromisoformat(day), count)


def raw_item(
    ident="1", day="01042025", fob="1", exporter="10", weight="1", at=ARRIVAL_TIME
) -> tuple:
    """Build a ``raw_exports`` row."""
    return (day, ident, exporter, "0", fob, weight, "100", at)


def raw_package(ident="1", count="1", day="01042025", at=ARRIVAL_TIME) -> tuple:
    """Build a ``raw_packages`` row."""
    return (ident, day, count, at)


def make_source_line(
    values: Sequence, layout: Layout = EXPORTS, description: str = "GOODS"
) -> str:
    """Format a raw row's values as a complete delimited line in the given source layout."""
    fields = ["0"] * layout.width
    fields[_DESCRIPTION_POSITIONS[layout.source_name]] = description
    for field, value in zip(layout.fields, values):
        fields[field.position] = value or ""
    return layout.separator.join(fields)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
