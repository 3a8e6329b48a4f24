"""File operations using the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a directory listing."""

    path: str
    is_folder: bool
    size: int


class Storage:
    """File system client that uses a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def depth(self, path: str) -> int:
        """Return the number of components in the fully qualified path."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).depth()

    def entries(self, path: str) -> Iterator[FileEntry]:
        """Yield a folder's non-hidden entries, a file's own entry, or nothing for a missing path."""
        for status in self._statuses(path):
            entry = FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )
            if _is_visible(entry.path.rsplit("/", 1)[-1]):
                yield entry

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries."""
        entry_names = (status.getPath().getName() for status in self._statuses(folder))
        return sorted(filter(_is_visible, entry_names))

    def try_reading(self, path: str) -> None:
        """Check that a file is readable by reading its first byte, propagating any error."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            stream.read()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rsplit('/', 1)[0]}/.{uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        fs, hadoop_path = self._resolve(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"cannot move {source} to {destination}")

    def _statuses(self, path: str) -> Iterable[JavaObject]:
        fs, hadoop_path = self._resolve(path)
        return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class ManagedFolder:
    """A folder with a generated unique name. The library only ever deletes managed folders."""

    def __init__(self, storage: Storage, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        self.path = f"{parent}/{self.name}"
        self._system, self._target = storage._resolve(self.path)

    def remove(self) -> None:
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application ends."""
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)


def _is_visible(name: str) -> bool:
    """Return whether a name is visible to Spark, which skips those starting with ``_`` or ``.``."""
    return not name.startswith(("_", "."))
