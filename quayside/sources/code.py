"""Make this library importable in the Python workers of the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from quayside.sources.scratch import scratch_folder
from quayside.sources.storage import Storage

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive submitted with the application.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        storage = Storage(spark)
        zip_path = f"{scratch_folder(spark, 'code')}/quayside-tasks.zip"
        storage.publish_bytes(zip_path, zip_buffer.getvalue())
        sc.addPyFile(next(storage.entries(zip_path)).path)
        _shipped_app_ids.add(sc.applicationId)
