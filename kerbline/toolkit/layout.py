"""Shuffle partition sizing based on row counts.

Spark sizes partitions by compressed bytes or uses a fixed count. Telemetry and timetables compress
so well that a single task can end up sorting millions of rows, and more as the table grows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000

_MIN_ROWS_PER_TASK = 10_000
_BUCKETS = 4_096


class Partitioning(NamedTuple):
    """A partition count (``tasks``) and the ``keys`` whose groups are known to fit in one task."""

    tasks: int | None = None
    keys: tuple[str, ...] = ()

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys``. The caller must ensure that each group is small."""
        return rows.repartition(self.tasks, *keys) if self.tasks and keys else rows

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by ``self.keys`` so that all per-key operations share one shuffle.

        For skewed data ``self.keys`` is empty and the input is returned unchanged, which lets Spark
        partially aggregate before shuffling.
        """
        return self.deal(rows, *self.keys)


# Defers to the session's shuffle settings.
UNMEASURED = Partitioning()


def measure_partitioning(rows: DataFrame, *keys: str) -> Partitioning:
    """Choose a partitioning by counting rows with non-null ``keys`` and checking for skew.

    Only the key columns are read.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    bucket_counts = rows.dropna(subset=list(keys)).groupBy(bucket).count()
    n_rows, max_bucket_rows = (
        n or 0 for n in bucket_counts.agg(F.sum("count"), F.max("count")).first()
    )
    is_skewed = max_bucket_rows - n_rows / _BUCKETS > ROWS_PER_TASK
    return Partitioning(estimate_task_count(rows, n_rows), () if is_skewed else keys)


def estimate_task_count(rows: DataFrame, n_rows: int) -> int:
    """Return a task count that limits rows per task while using the available cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / ROWS_PER_TASK), min(cores, n_rows // _MIN_ROWS_PER_TASK), 2
    )
