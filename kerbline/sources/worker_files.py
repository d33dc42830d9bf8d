"""PyArrow-based file access for Python workers, which cannot call the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys to the equivalent PyArrow S3FileSystem arguments.
S3_ARGUMENTS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.assumed.role.arn": "role_arn",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}

_S3_SCHEMES = ("s3", "s3a", "s3n")
_HDFS_SCHEMES = ("hdfs", "viewfs")
_HDFS_PREFIXES = ("spark.hadoop.dfs.", "spark.hadoop.fs.viewfs.")


def store_settings(spark: SparkSession, uri: str) -> dict[str, str]:
    """Return the session's Hadoop settings that a worker needs to open ``uri``."""
    scheme = urlsplit(uri).scheme
    if scheme in _S3_SCHEMES:
        hadoop_conf = spark._jsc.hadoopConfiguration()
        return {key: value for key in S3_ARGUMENTS if (value := hadoop_conf.get(key))}
    if scheme in _HDFS_SCHEMES:
        return {
            key.removeprefix("spark.hadoop."): value
            for key, value in spark.sparkContext.getConf().getAll()
            if key.startswith(_HDFS_PREFIXES)
        }
    return {}


def open_store(uri: str, settings: Mapping[str, str]) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow filesystem and a path within it."""
    parts = urlsplit(uri)
    if parts.scheme in _S3_SCHEMES:
        s3_kwargs = {
            arg: settings[key] for key, arg in S3_ARGUMENTS.items() if key in settings
        }
        return fs.S3FileSystem(**s3_kwargs), parts.netloc + unquote(parts.path)
    if parts.scheme in _HDFS_SCHEMES:
        host = f"{parts.scheme}://{parts.netloc}"
        return fs.HadoopFileSystem(host, 0, extra_conf=dict(settings)), unquote(
            parts.path
        )
    return fs.FileSystem.from_uri(uri)
