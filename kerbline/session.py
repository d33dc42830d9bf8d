"""Spark session configuration for the CLI and the tests.

Job results do not depend on these settings, so any existing session works as well.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Most joins here feed an aggregation on the same key. Split skewed partitions anyway.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SINGLE_MACHINE_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    # Avoid writing a checksum file for every local file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Tables are small in local mode, so Spark's defaults would process them on a single core.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a local session if ``cores`` is set, otherwise use the ``spark-submit`` resources."""
    options = dict(_COMMON_SETTINGS)
    if cores is not None:
        options |= _SINGLE_MACHINE_SETTINGS
        options |= {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
        }
    options |= settings or {}
    return SparkSession.builder.appName("kerbline").config(map=options).getOrCreate()
