"""Intermediate results that survive executor loss.

Data written to truncate lineage is stored under ``spark.checkpoint.dir``, a directory shared by
all nodes in the cluster.
"""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbline.errors import NoSharedFolderError
from kerbline.sources.filesystem import Location


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kerbline-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subdirectory that is deleted when the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    Location(spark, path).make_temporary_folder()
    return path


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the context. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_columns)), observation.get


class IterationStore:
    """Truncates lineage in a loop by writing each iteration to a new Parquet table.

    A checkpoint inherits the planner's size estimate, which is squared by every self-join. Reading
    back a written table gives each iteration accurate size statistics instead.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        folder = new_folder(spark, label)
        self._paths = (f"{folder}/{iteration}" for iteration in itertools.count())

    def save(self, frame: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``frame``, optionally partitioned by a column, and read it back."""
        path = next(self._paths)
        frame.write.parquet(path, partitionBy=partition_by, compression="zstd")
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def save_counting(self, frame: DataFrame, flag_col: str) -> tuple[DataFrame, int]:
        """Save ``frame`` and count the rows where ``flag_col`` is true in the same pass."""
        observation = Observation()
        saved_df = self.save(
            frame.observe(observation, F.count_if(flag_col).alias(flag_col))
        )
        return saved_df, observation.get[flag_col]
