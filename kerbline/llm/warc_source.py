"""A Python data source providing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Each row is one record. ``http_headers`` and ``payload`` hold its content block, and ``file`` holds
the archive path. Every other column, such as ``warc_target_uri``, maps to the WARC header of that
name, so a schema can select any header. Header filters are pushed down and evaluated before the
block is read, and blocks are never decoded if the schema omits the block columns. Prefer
``read_warc`` to loading the format by name.
"""

from __future__ import annotations

import io
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from gzip import BadGzipFile
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from kerbline.errors import MissingColumnsError, MissingInputError
from kerbline.llm.arrays import iter_run_slices
from kerbline.llm.warc_records import CorruptArchiveError, encode_record, read_records
from kerbline.shipping import ship_library
from kerbline.sources.filesystem import Location
from kerbline.sources.worker_files import open_store, store_settings

HEADER_SCHEMA = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
    "warc_payload_digest string, warc_refers_to string, content_type string, content_length long"
)
RECORD_SCHEMA = f"{HEADER_SCHEMA}, http_headers string, payload binary, file string"

_BLOCK_COLUMNS = {"http_headers", "payload"}
_NON_HEADER_COLUMNS = {*_BLOCK_COLUMNS, "file"}
_ACRONYMS = {"warc", "id", "ip", "uri"}
_HEADER_TYPES = {StringType(): str, LongType(): int}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FILE_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000
_BUFFER_BYTES = 1 << 20
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or recursively from a directory.

    Missing headers are null. A corrupt file fails the job rather than silently dropping records.

    Only ``where`` is pushed down. Spark 4.1 caches one set of pushed filters per loaded table, so
    filters from one query would leak into the next. An always-true nondeterministic filter blocks
    further predicate pushdown, which makes the returned DataFrame safe to reuse.
    """
    options = _register_source(spark, path) | {
        "partitions": str(spark.sparkContext.defaultParallelism)
    }
    records = spark.read.format("warc").schema(schema).options(**options).load()
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Append records to a directory of archives. The ``warc_type`` column is required.

    Null headers are omitted, but a missing record id or date is generated. A null payload is
    written as empty. Files become visible only after all tasks have succeeded.
    """
    options = _register_source(records.sparkSession, path) | {
        "compress": str(compress).lower()
    }
    records.write.format("warc").mode("append").options(**options).save()


class WarcSource(api.DataSource):
    """WARC data source. Options: ``path`` (full URI), ``partitions`` (minimum) and ``compress``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use mode('append')")
        if "warc_type" not in schema.names:
            raise MissingColumnsError("WARC records need a warc_type")
        return WarcWriter(dict(self.options))


class WarcReader(api.DataSourceReader):
    """Assigns whole files to partitions and reads the records that match the pushed filters."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self._options = options
        self._schema = schema
        self._filters = []
        header_fields = [
            field for field in schema if field.name not in _NON_HEADER_COLUMNS
        ]
        if any(field.dataType not in _HEADER_TYPES for field in header_fields):
            raise ValueError("header columns must be of type string or long")
        self._headers = {
            field.name: (
                _column_to_header_name(field.name).lower(),
                _HEADER_TYPES[field.dataType],
            )
            for field in header_fields
        }

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        for source_filter in filters:
            predicate = (
                source_filter.child
                if isinstance(source_filter, api.Not)
                else source_filter
            )
            is_supported = type(predicate) in _COMPARISONS or isinstance(
                predicate, api.IsNull | api.IsNotNull
            )
            if is_supported and predicate.attribute[0] in self._headers:
                self._filters.append(source_filter)
            else:
                yield source_filter

    def partitions(self) -> list[api.InputPartition]:
        """Pack files into partitions of similar size. Files are never split."""
        files = _list_archives(*open_store(self._options["path"], self._options))
        sizes = np.array([file.size for file in files], np.int64)
        target_bytes = np.clip(
            sizes.sum() // int(self._options.get("partitions", 1)), 1, _FILE_BYTES
        )
        groups = [
            files[file_slice]
            for file_slice in iter_run_slices(
                (np.cumsum(sizes) - sizes) // target_bytes
            )
        ]
        return [
            api.InputPartition([file.path for file in group])
            for group in groups or [[]]
        ]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self._options["path"], self._options)
        for path in partition.value:
            try:
                with io.BufferedReader(
                    store.open_input_file(path), _BUFFER_BYTES
                ) as file:
                    yield from self._in_batches(self._rows(file, path))
            except (CorruptArchiveError, BadGzipFile, EOFError, zlib.error) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _rows(self, file: io.BufferedReader, path: str) -> Iterator[dict[str, Any]]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        for headers, read_block in read_records(file):
            row = {
                column: convert(headers[name]) if name in headers else None
                for column, (name, convert) in self._headers.items()
            }
            if all(_evaluate_filter(predicate, row) for predicate in self._filters):
                if needs_block:
                    row["http_headers"], row["payload"] = _split_block(
                        headers, read_block()
                    )
                yield row | {"file": path}

    def _in_batches(self, rows: Iterator[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        batch = []
        batch_bytes = 0
        for row in rows:
            batch.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(batch, schema)
                batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, schema)


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Stages hidden files per task attempt and publishes those of successful attempts on commit."""

    def __init__(self, options: dict[str, str]) -> None:
        self._options = options
        self._compress = options.get("compress", "true") == "true"
        self._date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        store, output_dir = open_store(self._options["path"], self._options)
        store.create_dir(output_dir)
        filenames = []
        records = (record for batch in iterator for record in self._encode(batch))
        for first_record in records:
            filenames.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self._compress else ''}"
            )
            with store.open_output_stream(
                f"{output_dir}/.{filenames[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < _FILE_BYTES and (record := next(records, None)):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(filenames)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        store, output_dir = open_store(self._options["path"], self._options)
        store.create_dir(output_dir)
        for message in messages:
            for filename in message.names:
                store.move(f"{output_dir}/.{filename}", f"{output_dir}/{filename}")

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        columns = [
            c
            for c in batch.schema.names
            if c not in {*_NON_HEADER_COLUMNS, "content_length"}
        ]
        header_names = {column: _column_to_header_name(column) for column in columns}
        for start in range(0, len(batch), 256):
            for row in batch.slice(start, 256).to_pylist():
                headers = {
                    name: row[c]
                    for c, name in header_names.items()
                    if row[c] is not None
                }
                headers.setdefault("WARC-Date", self._date)
                if "WARC-Record-ID" not in headers:
                    headers["WARC-Record-ID"] = f"<{uuid.uuid4().urn}>"
                block = row.get("payload") or b""
                if row.get("http_headers") is not None:
                    block = (
                        f"{row['http_headers']}\r\n\r\n".encode("latin-1", "replace")
                        + block
                    )
                yield encode_record(headers, block, self._compress)


def _register_source(spark: SparkSession, path: str) -> dict[str, str]:
    """Register the data source and return the options that workers need to access ``path``."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Writers resolve formats via the active session, which is only set in the thread that created it.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    uri = Location(spark, path).uri()
    return {"path": uri, **store_settings(spark, uri)}


def _list_archives(store: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    path_info = store.get_file_info(path)
    if path_info.type == fs.FileType.NotFound:
        raise MissingInputError(path)
    if path_info.is_file:
        return [path_info]
    entries = store.get_file_info(fs.FileSelector(path, recursive=True))
    archives = (
        f
        for f in entries
        if f.is_file and re.fullmatch(r"[^.].*\.warc(\.gz)?", f.base_name)
    )
    return sorted(archives, key=lambda file: file.path)


def _column_to_header_name(column: str) -> str:
    parts = column.lower().split("_")
    return "-".join(
        part.upper() if part in _ACRONYMS else part.capitalize() for part in parts
    )


def _evaluate_filter(predicate: api.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a pushed filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _split_block(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP headers, if any, and the unmodified payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    http_headers, *body = _BLANK_LINE.split(block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(body)
