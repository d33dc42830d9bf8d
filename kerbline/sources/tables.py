"""Plain Parquet tables with full and partition-level overwrites."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.errors import MissingInputError
from kerbline.scratch import cached, materialize
from kerbline.sources.filesystem import Location
from kerbline.toolkit.frames import empty_frame
from kerbline.toolkit.joins import prepare_for_skew_join, join_null_safe

# Above this many affected partitions, filter with a semi join instead of listing paths.
MAX_NAMED_PARTITIONS = 1_000

_NEEDS_NO_ESCAPING = re.compile(r"[0-9A-Za-z_-]+")


class AffectedPartitions:
    """The set of partitions affected by a batch.

    A batch usually affects only a few partitions. These are read directly by path, so the cost of
    an update does not grow with the table's history.
    """

    def __init__(self, batch_df: DataFrame, columns: Sequence[str]) -> None:
        self.columns = list(columns)
        self.keys = batch_df.select(*columns).distinct()
        string_keys = self.keys.select(
            *[F.col(name).cast("string") for name in columns]
        )
        key_rows = string_keys.limit(MAX_NAMED_PARTITIONS + 1).collect()
        path_safe = all(
            _NEEDS_NO_ESCAPING.fullmatch(value or "")
            for row in key_rows
            for value in row
        )
        self.is_empty = not key_rows
        self.folders: list[str] | None = None
        if path_safe and len(key_rows) <= MAX_NAMED_PARTITIONS:
            self.folders = sorted(
                self._folder_template() % tuple(row) for row in key_rows
            )

    def _folder_template(self) -> str:
        return "/".join(f"{name}=%s" for name in self.columns)

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the affected partitions."""
        if self.folders is None:
            return join_null_safe(
                rows, prepare_for_skew_join(self.keys), self.columns, "left_semi"
            )
        values = [F.col(name).cast("string") for name in self.columns]
        partition_path = F.format_string(self._folder_template(), *values)
        return rows.dropna(subset=self.columns).filter(
            partition_path.isin(self.folders)
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table with its partitioning and sort order. Writes return the row count written.

    If ``schema`` is omitted, it is inferred from the files. Partitioned tables need an explicit
    schema, or partition type inference would read ``hh=07`` as the integer 7.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return Location(self.spark, self.path).exists()

    def was_completed(self) -> bool:
        """Return whether a write has completed since the table was last cleared."""
        return Location(self.spark, f"{self.path}/_SUCCESS").exists()

    def read(self) -> DataFrame:
        """Read the full table, raising ``MissingInputError`` if it does not exist."""
        if not self.exists():
            raise MissingInputError(f"no table at {self.path}")
        return self._load([self.path])

    def read_or_empty(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist."""
        return self._load([self.path] if self.exists() else [])

    def read_partitions(self, partitions: AffectedPartitions) -> DataFrame:
        """Read the given partitions, skipping any that do not exist."""
        if partitions.folders is None:
            return partitions.restrict(self.read_or_empty())
        return self._load(Location(self.spark, self.path).existing(partitions.folders))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Sort or rebalance rows for writing, to limit file count and split large partitions."""
        if self.order_by:
            return rows.orderBy(
                *self.partition_by, *map(F.asc_nulls_last, self.order_by)
            )
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the full table, preserving the existing data if computing ``rows`` fails.

        Spark clears the target directory before evaluating the input, so it is materialized first.
        """
        rows = materialize(rows) if self.exists() else rows
        return self._write(rows, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._write(rows, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, rows: DataFrame, **parquet_options: str) -> int:
        """Append rows to the table."""
        return self._write(rows, "append", **parquet_options)

    def merge(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: AffectedPartitions | None = None,
    ) -> int:
        """Apply ``merge_fn`` to the table, or to the given partitions, and write back the result.

        The table holds the only copy of these rows, so the result is written to a staging directory
        before it is committed. If a commit is interrupted, the next merge completes it first.
        """
        staging_table = Table(self.spark, f"{self.path}.pending/rows", self.schema)
        # The marker is non-empty exactly while the staged data is complete but uncommitted.
        marker = Location(self.spark, f"{self.path}.pending/swap")

        def commit_staged() -> int:
            rows_written = self.replace_partitions(staging_table.read())
            marker.write_bytes(b"")
            return rows_written

        if marker.exists() and marker.file_size():
            commit_staged()
        existing_df = (
            self.read_or_empty()
            if partitions is None
            else self.read_partitions(partitions)
        )
        staging_table._write(merge_fn(existing_df), "overwrite")
        marker.write_bytes(b"unfinished")
        return commit_staged()

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: AffectedPartitions | None = None,
    ) -> int:
        """Upsert ``rows`` on ``keys`` using null-safe equality."""

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return join_null_safe(existing_df, rows, keys, "left_anti").unionByName(
                rows
            )

        with cached(rows):
            return self.merge(apply_upsert, partitions)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        if self.schema is None:
            return self.spark.read.parquet(*paths)
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*paths)
        df = reader.option("basePath", self.path).parquet(*paths)
        # Partition values are never null here, but Spark writes empty strings to the null partition.
        df = df.fillna("", subset=list(self.partition_by))
        return df.selectExpr(*StructType.fromDDL(self.schema).names)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> int:
        observation = Observation()
        writer = (
            self.arrange(rows).observe(observation, F.count("*").alias("rows")).write
        )
        writer.mode(mode).options(**options).partitionBy(*self.partition_by).parquet(
            self.path
        )
        return observation.get["rows"]
