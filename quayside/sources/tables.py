"""Versioned tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so a job that fails midway
loses the table, and a job cannot read the table it overwrites. Here each write goes to a new
folder (a load) and is then committed by a small version manifest listing the table's folders::

    exportaciones/_loads/load=<time>-<id>/anio=2025/mes=3/part-....parquet
    exportaciones/_loads/load=<time>-<id>/anio=2025/mes=4/part-....parquet
    exportaciones/_versions/0000000002.json

Spark skips folders that start with an underscore, so reading the table path directly finds no
data rather than a mix of old and new loads.

Only one ``Table`` instance may write to a table at a time, though it may use multiple threads.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quayside.sources.storage import ManagedFolder, Storage

# Number of versions for which a writer retains its superseded folders, for in-flight readers.
GRACE_VERSIONS = 10

# Compaction fan-in: ``append_compacting`` merges this many loads of the same tier into one.
MERGED_LOADS = 4

# Partition column values, or a scalar if there is only one partition column.
Partition = int | Sequence[int]


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A file-based table, optionally partitioned by integer columns.

    Every write accepts keyword ``marks``: JSON commit metadata, such as a streaming batch ID,
    saved atomically with the rows so that a restarted job can recover its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self._root = f"{self.path}/_loads"
        self._format = file_format
        self._options = dict(options or {})
        self._storage = Storage(spark)
        self._last_seen = _Version()
        self._publishing = Lock()
        self._last_needed_by: dict[ManagedFolder, int] = {}

    def exists(self) -> bool:
        return self._current().number > 0

    def marks(self) -> dict[str, Any]:
        """Return the latest value of each commit metadata key."""
        return dict(self._current().marks)

    def types(self) -> dict[str, str]:
        """Return each column's data type, or an empty dict before the first write."""
        schema = self._current().schema
        columns = StructType.fromJson(schema) if schema else []
        return {column.name: column.dataType.simpleString() for column in columns}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        version = self._current()
        if not version.number:
            raise MissingTableError(f"no table has been written to {self.path} yet")
        if partitions is None:
            return self._scan(version, version.folders)
        return self._scan(
            version, list(filter(self._belongs_to(partitions), version.folders))
        )

    def replace(self, rows: DataFrame, *, rebalance: bool = True, **marks: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, lambda folder: True, marks, rebalance)

    def append(self, rows: DataFrame, *, rebalance: bool = True, **marks: Any) -> None:
        """Append ``rows``. New columns are added to the schema and are null in existing rows.

        Without ``rebalance``, each task writes its own file to each partition.
        """
        self._require_stored_columns(rows)
        self._write(rows, lambda folder: False, marks, rebalance)

    def append_compacting(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint("rebalance"),
        **marks: Any,
    ) -> None:
        """Append ``rows`` with tiered compaction, periodically merging recent loads into the new one.

        After ``n`` such appends the table has about ``log n`` loads, and each row has been
        rewritten about ``log n`` times. ``combine`` may aggregate the rows being compacted.
        """
        self._require_stored_columns(rows)
        version = self._current()
        append_count = quotient = version.marks.get("appends", 0) + 1
        load_ids = list(dict.fromkeys(map(_get_load_id, version.folders)))
        num_retained = len(load_ids)
        while quotient % MERGED_LOADS == 0:
            quotient, num_retained = quotient // MERGED_LOADS, max(
                num_retained - MERGED_LOADS + 1, 0
            )
        to_compact = [
            folder
            for folder in version.folders
            if _get_load_id(folder) in load_ids[num_retained:]
        ]
        if to_compact:
            rows = combine(
                rows.unionByName(
                    self._scan(version, to_compact), allowMissingColumns=True
                )
            )
        self._write(
            rows, set(to_compact).__contains__, {**marks, "appends": append_count}
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        *,
        rebalance: bool = True,
        **marks: Any,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving files in other partitions untouched."""
        self._require_stored_columns(rows)
        self._write(rows, self._belongs_to(partitions), marks, rebalance)

    def clear(self, schema: StructType) -> None:
        """Truncate the table, creating it if it does not exist."""
        with self._publishing:
            self._publish(self._current(), schema, [], {})

    def current_folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read files directly."""
        return [f"{self._root}/{folder}" for folder in self._current().folders]

    def superseded_folders(self) -> list[str]:
        """Return the folders the current version does not reference, for a retention job to expire.

        This includes the uncommitted folder of any write in progress.
        """
        active_folders = set(self._current().folders)
        active_loads, unused = _get_load_ids(active_folders), []
        for load in self._storage.names(self._root):
            unused += (
                sorted(set(self._folders_of(load)) - active_folders)
                if load in active_loads
                else [load]
            )
        return [f"{self._root}/{folder}" for folder in unused]

    def _scan(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema).options(
            basePath=self._root, **self._options
        )
        paths = [f"{self._root}/{folder}" for folder in folders]
        return reader.load(paths, self._format).select(*schema.names)

    def _current(self) -> _Version:
        """Return the latest version, listing manifests once and then probing for newer ones by number."""
        version = self._last_seen
        number = version.number
        if not number and (
            manifest_names := self._storage.names(f"{self.path}/_versions")
        ):
            number = int(manifest_names[-1].removesuffix(".json"))
        while self._storage.exists(self._version_file(number + 1)):
            number += 1
        if number != version.number:
            version = _Version(
                **json.loads(self._storage.read_text(self._version_file(number)))
            )
            self._last_seen = version
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _folders_of(self, load_id: str) -> list[str]:
        """List a load's partition folders, or the load folder itself if the table is unpartitioned."""
        folders = [load_id]
        for _ in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._storage.names(f"{self._root}/{folder}")
            ]
        return folders

    def _belongs_to(self, partitions: Iterable[Partition]) -> Callable[[str], bool]:
        partition_keys = ([key] if isinstance(key, int) else key for key in partitions)
        partition_paths = {
            "/".join(
                f"{name}={value}"
                for name, value in zip(self.partition_by, key, strict=True)
            )
            for key in partition_keys
        }
        return lambda folder: folder.partition("/")[2] in partition_paths

    def _require_stored_columns(self, rows: DataFrame) -> None:
        missing_columns = self._current().folders and self.types().items() - set(
            rows.dtypes
        )
        if missing_columns:
            raise ValueError(
                f"new rows of {self.path} lack the stored columns {sorted(missing_columns)}"
            )

    def _write(
        self,
        rows: DataFrame,
        is_superseded: Callable[[str], bool],
        marks: Mapping[str, Any],
        rebalance: bool = True,
    ) -> None:
        if self.partition_by and rebalance:
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        load = ManagedFolder(
            self._storage, self._root, f"load={datetime.now():%Y%m%dT%H%M%S}"
        )
        rows.write.partitionBy(*self.partition_by).save(
            load.path, self._format, **self._options
        )
        new_folders = self._folders_of(load.name)
        with self._publishing:
            version = self._current()
            retained_folders = [
                folder for folder in version.folders if not is_superseded(folder)
            ]
            self._last_needed_by[load] = version.number + 1
            self._publish(version, rows.schema, retained_folders + new_folders, marks)

    def _publish(
        self,
        previous: _Version,
        schema: StructType,
        folders: list[str],
        marks: Mapping[str, Any],
    ) -> None:
        number = previous.number + 1
        version = _Version(
            number, schema.jsonValue(), folders, {**previous.marks, **marks}
        )
        self._storage.publish_text(
            self._version_file(number), json.dumps(asdict(version))
        )
        self._last_seen = version
        self._remove_own_superseded(version)

    def _remove_own_superseded(self, version: _Version) -> None:
        """Delete this writer's expired loads to limit disk usage. Loads from earlier runs are kept."""
        active_loads = _get_load_ids(version.folders)
        for load, last_used_version in list(self._last_needed_by.items()):
            if load.name in active_loads:
                self._last_needed_by[load] = version.number
            elif version.number - last_used_version > GRACE_VERSIONS:
                load.remove()
                del self._last_needed_by[load]


def _get_load_ids(folders: Iterable[str]) -> set[str]:
    return set(map(_get_load_id, folders))


def _get_load_id(folder: str) -> str:
    return folder.partition("/")[0]
