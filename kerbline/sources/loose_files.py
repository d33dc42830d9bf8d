"""Listing, reading and writing directory trees of small files with arbitrary names.

Spark's built-in file sources skip files that are empty or have a path segment starting with ``_``
or ``.``, hold the entire listing on the driver, and offer no control over output file names.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.scratch import materialize_with_metrics
from kerbline.shipping import ship_library
from kerbline.sources.filesystem import Location
from kerbline.sources.worker_files import open_store, store_settings

# Trees with more files than this are listed in parallel, with one task per top-level directory.
MAX_FILES_LISTED_AT_ONCE = 20_000

_BYTES_PER_TASK = 32 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024
_LISTING = pa.schema(
    {"name": pa.string(), "modified_us": pa.int64(), "size": pa.int64()}
)
# Parquet files, Hadoop success markers and checksums, and temporary files from interrupted writes.
_EXCLUDED_FILE_PATTERN = re.compile(
    r"(?s).*\.parquet|_SUCCESS|\..*\.crc|\.[0-9a-f]{32}\.writing"
)


@dataclass(frozen=True)
class LooseFiles:
    """The files under a directory, each identified by its relative path ``name``."""

    uri: str
    settings: dict[str, str]

    @classmethod
    def below(cls, spark: SparkSession, path: str) -> LooseFiles:
        """Create an instance rooted at ``path`` on one of the session's file systems."""
        uri = Location(spark, path).uri()
        return cls(uri, store_settings(spark, uri))

    def read(
        self,
        spark: SparkSession,
        enters: Callable[[str], bool] = lambda _: True,
        also: Iterable[str] = (),
    ) -> DataFrame | None:
        """Return each file's ``name``, ``modified`` and ``content``, or None if there are no files.

        Only subdirectories accepted by the ``enters`` predicate or named in ``also`` are listed.
        A file is opened only if a query needs its content.
        """
        top_dirs = [
            name
            for name, entry in self._entries("")
            if not entry.is_file and enters(name)
        ]
        extra_dirs = [
            folder
            for folder in also
            if not all(map(enters, _iter_folder_and_parents(folder)))
        ]
        roots = [(top, True) for top in top_dirs] + [
            (folder, False) for folder in ["", *extra_dirs]
        ]
        files = list(islice(self._walk(roots, enters), MAX_FILES_LISTED_AT_ONCE + 1))
        if not files:
            return None
        ship_library(spark)
        if len(files) <= MAX_FILES_LISTED_AT_ONCE:
            listing = spark.createDataFrame(pa.Table.from_pylist(files, _LISTING))
            cost = sum(file["size"] + _FILE_OPEN_COST_BYTES for file in files)
        else:
            listing, cost = self._list_in_tasks(spark, roots, enters)

        def read_contents(names: pa.Array) -> pa.Array:
            store, root = open_store(self.uri, self.settings)
            return pa.array(
                [_read(store, f"{root}/{n}") for n in names.to_pylist()], pa.binary()
            )

        num_tasks = max(
            math.ceil(cost / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
        )
        return listing.repartition(num_tasks, "name").select(
            "name",
            F.timestamp_micros("modified_us").alias("modified"),
            F.arrow_udf(read_contents, "binary")("name").alias("content"),
        )

    def write(self, files: DataFrame) -> DataFrame:
        """Lazily write each ``content`` to its ``name``, reporting success in a ``stored`` column.

        Each write is atomic. An existing file is never overwritten and counts as stored only if
        its content matches, so tasks are safe to retry.
        """
        ship_library(files.sparkSession)

        def write_contents(names: pa.Array, contents: pa.Array) -> pa.Array:
            store, root = open_store(self.uri, self.settings)
            pairs = zip(names.to_pylist(), contents.to_pylist())
            return pa.array(
                [_create(store, f"{root}/{name}", content) for name, content in pairs]
            )

        write_udf = F.arrow_udf(write_contents, "boolean").asNondeterministic()
        return files.withColumn("stored", write_udf("name", "content")).drop("content")

    def _entries(self, folder: str) -> list[tuple[str, fs.FileInfo]]:
        store, root = open_store(self.uri, self.settings)
        entries = store.get_file_info(
            fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
        )
        return [(posixpath.join(folder, entry.base_name), entry) for entry in entries]

    def _walk(
        self, roots: Iterable[tuple[str, bool]], enters: Callable[[str], bool]
    ) -> Iterator[dict]:
        for folder, recursive in roots:
            for name, entry in self._entries(folder):
                if entry.is_file and not _EXCLUDED_FILE_PATTERN.fullmatch(
                    entry.base_name
                ):
                    yield {
                        "name": name,
                        "modified_us": entry.mtime_ns // 1000,
                        "size": entry.size,
                    }
                elif entry.type == fs.FileType.Directory and recursive and enters(name):
                    yield from self._walk([(name, True)], enters)

    def _list_in_tasks(
        self,
        spark: SparkSession,
        roots: list[tuple[str, bool]],
        enters: Callable[[str], bool],
    ) -> tuple[DataFrame, int]:
        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                files = self._walk(
                    (roots[index] for index in batch["id"].to_pylist()), enters
                )
                while chunk := list(islice(files, MAX_FILES_LISTED_AT_ONCE)):
                    yield pa.RecordBatch.from_pylist(chunk, _LISTING)

        root_ids = spark.range(len(roots), numPartitions=len(roots))
        listing = root_ids.mapInArrow(
            list_files, "name string, modified_us bigint, size bigint"
        )
        cost = F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
        listing, metrics = materialize_with_metrics(listing, cost=cost)
        return listing, metrics["cost"]


def _iter_folder_and_parents(folder: str) -> Iterator[str]:
    while folder:
        yield folder
        folder = posixpath.dirname(folder)


def _read(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_stream(path, compression=None) as file:
        return file.read()


def _create(store: fs.FileSystem, path: str, content: bytes) -> bool:
    if (existing := store.get_file_info(path)).type != fs.FileType.NotFound:
        return existing.is_file and _read(store, path) == content
    store.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.writing"
    with store.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    store.move(temp_path, path)
    return True
