"""Scratch space for intermediate tables, in the shared folder named by ``spark.checkpoint.dir``.

A result that is used more than once is written here and read back. That cuts its lineage, and
unlike a cache it survives the loss of executors.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quayside.session import runs_locally
from quayside.sources.storage import ManagedFolder, Storage

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch root paths, keyed by (application ID, shared folder).
_application_folders: dict[tuple[str, str], str] = {}

# Folders staged so far by this thread's innermost active ``frees_scratch`` call.
_working_folders: ContextVar[list[ManagedFolder]] = ContextVar("working_folders")

Arguments = ParamSpec("Arguments")


@dataclass(frozen=True)
class Staged:
    """A DataFrame materialized in scratch space, with the metrics observed during the write.

    ``size`` is the uncompressed size in bytes. The data is deleted when the application ends, or
    on exit when this object is used as a context manager.
    """

    rows: DataFrame
    count: int
    size: float
    figures: dict[str, Any]
    folder: ManagedFolder

    def __enter__(self) -> Staged:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the staged files. No action that reads them may run afterwards."""
        self.folder.remove()

    def where(self, condition: Column | str) -> Staged:
        """Filter the rows. ``count`` and ``size`` are not recomputed and become upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def in_session(self, spark: SparkSession) -> Staged:
        """Return a copy that reads the staged files in another Spark session."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self.folder.path)
        )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, cleaned up when the application ends."""
    return _create_scratch_folder(spark, label).path


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path like ``scratch_folder``, and delete the folder when the context exits."""
    folder = _create_scratch_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


def stage(rows: DataFrame, **figures: Column) -> Staged:
    """Write rows to scratch space, computing count, size and extra aggregates in the same pass."""
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark, "stage")
    _working_folders.get([]).append(folder)
    metric_exprs = {
        **figures,
        "_count": F.count("*"),
        "_size": _uncompressed_size_expr(rows),
    }
    observation = Observation()
    aliased_exprs = (expr.alias(name) for name, expr in metric_exprs.items())
    rows.observe(observation, *aliased_exprs).write.parquet(folder.path)
    metrics = dict(observation.get)
    count = metrics.pop("_count")
    size = metrics.pop("_size")
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    return Staged(staged_df, count, size, metrics, folder)


def frees_scratch(
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to stage its result and delete any intermediate data it staged."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        staged_folders: list[ManagedFolder] = []
        outer_folders = _working_folders.get([])
        token = _working_folders.set(staged_folders)
        try:
            result = stage(compute(*args, **kwargs))
            outer_folders.append(staged_folders.pop())
            return result.rows
        finally:
            _working_folders.reset(token)
            for folder in staged_folders:
                folder.remove()

    return wrapper


def _uncompressed_size_expr(rows: DataFrame) -> Column:
    size_exprs = (
        _value_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum({' + '.join(['8L', *size_exprs])}), 0)")


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for the size in bytes of a value within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(_value_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _value_size_sql("item", data_type.elementType)
        if "item" not in element_size_sql:
            return (
                f"16 + bigint(coalesce(array_size({expr}), 0)) * ({element_size_sql})"
            )
        return f"16 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_size_sql}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    return "8"


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    storage = Storage(spark)
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        folder = ManagedFolder(storage, shared_folder, "quayside")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return ManagedFolder(storage, _application_folders[key], label)


def _get_shared_folder(spark: SparkSession) -> str:
    configured_folder = spark.conf.get(_SHARED_FOLDER_SETTING, None)
    if folder := configured_folder or spark.sparkContext.getCheckpointDir():
        return folder.rstrip("/")
    if runs_locally(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
