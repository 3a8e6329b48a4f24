"""Read headerless delimited files by field position.

An input path is either a file or a directory holding one large file, split into part files at
line boundaries.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split_part,
    url_decode,
)

from quayside.concurrency import map_concurrently
from quayside.functions.delimited import (
    is_blank,
    split_fields,
    unquote,
    normalize_nulls,
)
from quayside.layouts import Layout
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage
from quayside.sources.storage import Storage

log = logging.getLogger(__name__)

SPLIT_COLUMNS = ("file_name", "part", "offset")

_GLOB_ESCAPES = str.maketrans({character: "\\" + character for character in "\\*?[]{}"})


class NoReadableFilesError(ValueError):
    """None of a source's files could be read."""


@dataclass(frozen=True)
class FileCheck:
    """A source's input paths, grouped by readability. Empty files count as missing."""

    readable: list[str]
    missing: list[str]
    unreadable: list[str]

    @property
    def skipped(self) -> list[str]:
        return self.missing + self.unreadable


def check_files(spark: SparkSession, paths: Iterable[str], layout: Layout) -> FileCheck:
    """Classify the input files, log the ones to skip, and raise if none is readable.

    Files are probed up front rather than read with ``ignoreCorruptFiles``, because that option
    also suppresses mid-file failures and would cause a partial load. Probing runs in Spark tasks.
    Only files that fail the probe are rechecked on the driver to determine the cause.
    """
    paths = list(paths)
    names_by_folder = defaultdict(set)
    for folder, _, name in (path.rpartition("/") for path in paths):
        names_by_folder[folder].add(name)
    verified_paths = {
        f"{folder}/{name}"
        for folder, names in names_by_folder.items()
        if folder
        for name in _probe_readable_entries(spark, folder, names)
    }
    unverified_paths = [path for path in paths if path not in verified_paths]
    states = map_concurrently(
        spark, partial(_file_state, Storage(spark)), unverified_paths
    )
    states = dict(zip(unverified_paths, states))
    paths_by_state = {"readable": [], "missing": [], "unreadable": []}
    for path in paths:
        state = states.get(path, "readable")
        paths_by_state[state].append(path)
        if state != "readable":
            log.warning("%s: skipping %s file %s", layout.source_name, state, path)
    file_check = FileCheck(**paths_by_state)
    if not file_check.readable:
        raise NoReadableFilesError(
            f"{layout.source_name}: no file could be read "
            f"({len(file_check.missing)} missing, {len(file_check.unreadable)} unreadable)"
        )
    return file_check


def extract(spark: SparkSession, paths: Iterable[str], layout: Layout) -> DataFrame:
    """Extract the layout's fields, as untrimmed strings, from each line of the readable files."""
    return read_records(spark, check_files(spark, paths, layout).readable, layout)


def read_records(
    spark: SparkSession, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read records like ``extract``, from files that have already been checked."""
    return records_from_text(read_text(spark, paths), layout)


def read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files' lines without decoding them. Paths are treated literally, not as globs."""
    escaped_paths = [path.translate(_GLOB_ESCAPES) for path in paths]
    return spark.read.text(escaped_paths, recursiveFileLookup=True)


def entry_name(spark: SparkSession, folder: str) -> Column:
    """Return the name of the direct child of ``folder`` that a file source row was read from."""
    url_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", "")
    name = split_part(url_path, lit("/"), lit(Storage(spark).depth(folder) + 1))
    return url_decode(replace(name, lit("+"), lit("%2B")))


def decoded_line(layout: Layout) -> Column:
    """Decode a line with the layout's encoding, since Spark's text source returns raw bytes."""
    return decode(col("value").cast("binary"), layout.encoding)


def read_lines_with_splits(
    spark: SparkSession, folder: str, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read each ``line_text`` with its input split and a ``line_no`` that increases within it.

    ``SPLIT_COLUMNS`` identify a split. Stage the result before reusing it, because split
    boundaries and line numbers may differ between scans.
    """
    return read_text(spark, paths).select(
        entry_name(spark, folder).alias("file_name"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line_no"),
        decoded_line(layout).alias("line_text"),
    )


def split_order() -> list[Column | str]:
    """Return the sort keys for a file's splits: part file name in numeric order, then offset."""
    return [length("part"), "part", "offset"]


def read_lines(
    spark: SparkSession, folder: str, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read files as ``line_id``, ``file_name`` and ``line_text`` rows for auditing and repair.

    IDs are unique and increase in line order within each file.
    """
    lines = stage(read_lines_with_splits(spark, folder, paths, layout)).rows
    splits = lines.groupBy(*SPLIT_COLUMNS).agg(
        count("*").alias("lines"), F.max("line_no").alias("last")
    )
    # This unpartitioned window only processes one row per split.
    id_offset = F.sum("lines").over(Window.orderBy("file_name", *split_order())) - col(
        "last"
    )
    id_offsets = stage(splits.select(*SPLIT_COLUMNS, id_offset.alias("shift")))
    line_id = (col("line_no") + col("shift")).alias("line_id")
    return lookup_join(lines, id_offsets, SPLIT_COLUMNS).select(
        line_id, "file_name", "line_text"
    )


def records_from_text(
    df: DataFrame, layout: Layout, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse a batch or streaming text source into one raw row per non-blank line."""
    lines = df.where(~is_blank(col("value"))).withColumn(
        "line_text", decoded_line(layout)
    )
    return parse_fields(lines, layout, keep_cols)


def parse_fields(
    lines: DataFrame, layout: Layout, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line_text`` into the layout's fields. Missing fields are null; extras are ignored."""
    fields = split_fields(col("line_text"), layout.separator, layout.fields_needed)
    return select_named_fields(lines.withColumn("fields", fields), layout, keep_cols)


def select_named_fields(
    lines: DataFrame, layout: Layout, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select fields like ``parse_fields``, from lines already split into a ``fields`` array."""
    raw_fields = [
        get("fields", field.position).alias(field.name) for field in layout.fields
    ]
    return unquote_fields(lines.select(*keep_cols, *raw_fields), layout.columns)


def unquote_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unquote raw fields and convert null markers to null, without trimming whitespace."""
    df = df.withColumns({name: unquote(col(name)) for name in columns})
    return df.withColumns({name: normalize_nulls(name) for name in columns})


def _probe_readable_entries(
    spark: SparkSession, folder: str, names: set[str]
) -> set[str]:
    """Return the named entries of ``folder`` whose first block a Spark task can read.

    In ``multiLine`` mode, the JSON reader stops at a file's first token and yields one empty row.
    No other built-in source opens a file without reading all of it.
    """
    existing_names = names.intersection(Storage(spark).names(folder))
    if not existing_names:
        return set()
    paths = [f"{folder}/{name}".translate(_GLOB_ESCAPES) for name in existing_names]
    reader = spark.read.schema("unused int").options(
        multiLine=True,
        encoding="ISO-8859-1",
        ignoreCorruptFiles=True,
        ignoreMissingFiles=True,
        recursiveFileLookup=True,
    )
    try:
        return {
            name
            for (name,) in reader.json(paths)
            .select(entry_name(spark, folder))
            .collect()
        }
    except (Py4JJavaError, PySparkException):
        # Reader options cannot suppress some failures, such as permission errors.
        return set()


def _file_state(storage: Storage, path: str) -> str:
    """Classify a path by its first non-empty part file. An unreadable later part fails the load."""
    try:
        has_parts = False
        for part in storage.entries(path):
            if part.size or part.is_folder:
                storage.try_reading(part.path)
                return "readable"
            has_parts = True
        return "missing" if has_parts or not storage.exists(path) else "unreadable"
    except Py4JJavaError as error:
        log.warning("cannot open %s: %s", path, error.java_exception.toString())
        return "unreadable"
