"""Expressions to parse and build bronze file paths, which are relative to the bronze root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.clock import stamp_time

_SNAPSHOT_PATH_PATTERN = r"^dt=[^/]*/hh=[^/]*/posicao_[^/]*\.json\z"
_SNAPSHOT_NAME_PATTERN = r"/posicao_(\d{8}_\d{6})(?:_([^/]+))?\.json\z"


def extract_partition_value(path: Column, key: str) -> Column:
    """Extract the value of the last ``key=`` directory in a path; return null if there is none."""
    partition_dir = F.regexp_extract(path, rf"(?s)^(?:.*/)?({key}=[^/]*)/", 1)
    return F.substr(F.nullif(partition_dir, F.lit("")), F.lit(len(key) + 2))


def extract_path_partitions(path: Column) -> dict[str, Column]:
    """Extract the collection date ``dt`` and hour ``hh`` from a path, as strings."""
    return {key: extract_partition_value(path, key) for key in ("dt", "hh")}


def is_json_path(path: Column) -> Column:
    """Check for the ``.json`` suffix of a fully written file; ``.json.tmp`` and ``.JSON`` fail."""
    return path.endswith(".json")


def is_snapshot_path(path: Column) -> Column:
    """Check whether a path follows the collector's partition layout and naming convention."""
    return path.rlike(_SNAPSHOT_PATH_PATTERN)


def build_snapshot_path(dt: Column, hh: Column, stamp: Column, feed: Column) -> Column:
    """Build a snapshot path. The feed is URL-encoded so it cannot introduce a path separator."""
    return F.format_string(
        "dt=%s/hh=%s/posicao_%s_%s.json", dt, hh, stamp, F.url_encode(feed)
    )


def parse_snapshot_time(path: Column) -> Column:
    """Parse the collection time from a snapshot file name; return null if missing or invalid."""
    return stamp_time(F.regexp_extract(path, _SNAPSHOT_NAME_PATTERN, 1))


def parse_snapshot_feed(path: Column) -> Column:
    """Extract the feed after the timestamp in a snapshot file name; return null if missing."""
    return F.nullif(F.regexp_extract(path, _SNAPSHOT_NAME_PATTERN, 2), F.lit(""))
