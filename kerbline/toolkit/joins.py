"""Helpers for size-checked broadcast joins, skew joins, null-safe joins and conditional joins."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.scratch import materialize_with_metrics
from kerbline.toolkit import layout
from kerbline.toolkit.frames import find_large_groups

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_PARTITION_COUNT_UPPER_BOUND = 1_000_000
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it only if its measured size allows.

    By default Spark relies on estimates from compressed file sizes. After a few aggregations these
    are so inaccurate that it may broadcast the large side instead.
    """
    rows, metrics = materialize_with_metrics(rows, size=size_in_bytes(rows))
    return with_join_hint(rows, metrics["size"])


def join_lookup(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join a lookup table with one row per key, bounding task size as either side grows.

    The lookup is broadcast if its measured size allows. Otherwise both sides are materialized and
    repartitioned based on row count for a sort-merge join. Rows with skewed keys that exceed the
    per-task limit skip the shuffle and are broadcast joined to their few matching lookup rows.
    """
    join_keys, row_count = list(keys), F.count("*")
    lookup_df, lookup_metrics = materialize_with_metrics(
        lookup_df, size=size_in_bytes(lookup_df), n_rows=row_count
    )
    if lookup_metrics["size"] <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), join_keys, "left")

    rows, left_metrics = materialize_with_metrics(rows, n_rows=row_count)
    partitioning = layout.Partitioning(
        layout.estimate_task_count(
            rows, max(left_metrics["n_rows"], lookup_metrics["n_rows"])
        ),
        keys,
    )
    shuffled_lookup = partitioning.gather(lookup_df).hint("merge")
    skewed_keys = find_large_groups(rows, keys, layout.ROWS_PER_TASK)
    if skewed_keys is None:
        return partitioning.gather(rows).join(shuffled_lookup, join_keys, "left")

    skewed_keys = F.broadcast(skewed_keys)
    skewed_df, skewed_lookup = (
        join_null_safe(side, skewed_keys, join_keys, "left_semi")
        for side in (rows, lookup_df)
    )
    non_skewed_joined = partitioning.gather(
        join_null_safe(rows, skewed_keys, join_keys, "left_anti")
    ).join(shuffled_lookup, join_keys, "left")
    return non_skewed_joined.unionByName(
        skewed_df.join(F.broadcast(skewed_lookup), join_keys, "left")
    )


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates in-memory size from serialized JSON length."""
    return F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))), F.lit(0)
    )


def with_join_hint(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if ``size`` is within the limit, otherwise a sort-merge join hint."""
    force_skew_join_optimization(rows.sparkSession)
    return rows.hint("broadcast" if size <= MAX_BROADCAST_BYTES else "merge")


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, even when an aggregation on the join key follows.

    By default Spark leaves a skewed key in one task if splitting it would add a shuffle. An
    explicitly configured value is never overridden.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregated DataFrame to be joined on its grouping key to potentially skewed data.

    Spark splits skewed partitions only if both sides come directly from a shuffle, and it skips the
    shuffle for a side already partitioned by the join key. A no-op coalesce discards that output
    partitioning, which forces the shuffle.
    """
    force_skew_join_optimization(aggregated_df.sparkSession)
    return aggregated_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    return _join(
        left,
        right,
        keys,
        lambda left_key, right_key: left_key.eqNullSafe(right_key),
        [],
        how,
    )


def join_where(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    """Equi-join on ``keys`` with an additional condition, keeping the left side's key columns."""
    return _join(left, right, keys, operator.eq, [condition], how)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    equality_fn: Callable[[Column, Column], Column],
    extra_conditions: list[Column],
    how: str,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        equality_fn(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), key_conditions + extra_conditions, how
    )
    return joined.drop(*right_aliases.values())
