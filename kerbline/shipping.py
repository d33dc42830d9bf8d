"""Distribution of this package to a session's Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from kerbline.scratch import new_folder
from kerbline.sources.filesystem import Location

_ARCHIVE = "kerbline-workers.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package's source files to the executors, once per application.

    A package imported from an archive was already distributed with ``--py-files`` and is skipped.
    """
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _SHIPPING_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in context.listFiles
        ):
            path = f"{new_folder(spark, 'library')}/{_ARCHIVE}"
            Location(spark, path).write_bytes(_zip_package(package_dir))
            context.addPyFile(Location(spark, path).uri())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
