"""Read the directory of Parquet tables that holds the input for each pipeline stage.

``source_files``
    The configured files: ``file_name``, ``source_name``, ``due_at`` and ``readable``.
``export_lines``, ``package_lines``
    The archived text of those files: ``line_id``, ``file_name`` and ``line_text``.
``raw_exports``, ``raw_packages``
    Raw rows as strings, with their arrival time ``received_at``.
``stored_exports``, ``stored_packages``
    Typed rows from earlier loads.
``range_requests``
    Date-range requests: ``request_id``, ``endpoint``, ``start_date`` and ``end_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import EXPORTS, PACKAGES, Layout
from quayside.sources.archive import LineArchive

_TABLE_NAME_STEMS = {EXPORTS.source_name: "export", PACKAGES.source_name: "package"}
_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

# Explicit schemas avoid one schema inference job per table and fail fast on a schema mismatch.
SCHEMAS = {
    "source_files": "file_name string, source_name string, due_at timestamp_ntz, readable boolean",
    "export_lines": _LINES_SCHEMA,
    "package_lines": _LINES_SCHEMA,
    "raw_exports": (
        "fechaacept string, numeroident string, nro_exportador string, pesobrutototal string, "
        "fobunitario string, pesobrutoitem string, codigoarancel string, received_at timestamp_ntz"
    ),
    "raw_packages": (
        "numeroident string, fechaacept string, cantidadbulto string, received_at timestamp_ntz"
    ),
    "stored_exports": (
        "fechaacept date, numeroident bigint, nro_exportador bigint, pesobrutototal double, "
        "fobunitario double, pesobrutoitem double, codigoarancel bigint"
    ),
    "stored_packages": "numeroident bigint, fechaacept date, cantidadbulto double",
    "range_requests": "request_id bigint, endpoint string, start_date string, end_date string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_archive(spark: SparkSession, data_dir: str, layout: Layout) -> LineArchive:
    """Read a source's archived files."""
    lines = read_table(
        spark, data_dir, f"{_TABLE_NAME_STEMS[layout.source_name]}_lines"
    )
    return LineArchive(layout, read_table(spark, data_dir, "source_files"), lines)


def read_raw(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a source's raw rows."""
    return read_table(spark, data_dir, f"raw_{_TABLE_NAME_STEMS[layout.source_name]}s")


def read_stored(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a source's typed rows from earlier loads."""
    return read_table(
        spark, data_dir, f"stored_{_TABLE_NAME_STEMS[layout.source_name]}s"
    )


def read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored exports and stored packages tables."""
    return read_stored(spark, data_dir, EXPORTS), read_stored(spark, data_dir, PACKAGES)
