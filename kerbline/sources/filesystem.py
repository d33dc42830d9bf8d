"""File operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Location:
    """A file or directory on one of the session's file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = path
        self._path = self._parse(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def existing(self, children: Iterable[str]) -> list[str]:
        """Return the full paths of the ``children`` that exist under this directory."""
        paths = (f"{self._text}/{child}" for child in children)
        return [path for path in paths if self._store.exists(self._parse(path))]

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._store.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def file_size(self) -> int:
        """Return the file size in bytes, or 0 for a directory."""
        status = self._store.getFileStatus(self._path)
        return status.getLen() if status.isFile() else 0

    def children(self) -> list[str]:
        """List the names of the files and subdirectories directly in this directory."""
        return [
            status.getPath().getName() for status in self._store.listStatus(self._path)
        ]

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file, keeping the old content until the write completes."""
        temp_path = self._parse(self._path.getParent(), f".{uuid.uuid4().hex}.writing")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(self._store, temp_path, self._path, options)

    def merge_into(self, target: str) -> None:
        """Move this file or directory to ``target``, skipping files that already exist there."""
        destination = self._parse(target)
        if not self._store.exists(destination):
            self._store.mkdirs(destination.getParent())
            if not self._store.rename(self._path, destination):
                raise OSError(f"cannot move {self._text} to {target}")
        elif self._store.getFileStatus(self._path).isDirectory():
            for child in self.children():
                Location(self._spark, f"{self._text}/{child}").merge_into(
                    f"{target}/{child}"
                )

    def make_folder(self) -> str:
        """Create a directory and return its fully qualified URI. Fail if the path exists."""
        if self.exists():
            raise FileExistsError(self._text)
        self._store.mkdirs(self._path)
        return self.uri()

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.make_folder()
        self._store.deleteOnExit(self._path)
