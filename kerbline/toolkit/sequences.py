"""Skew-resistant ordered operations per key that avoid sorting an entire key in one task.

A window partitioned only by key sends every row of a hot key to one task. Here each row has an
integer *position* that is unique within its key, such as a second or a sequence number, and windows
are partitioned by key and by block of positions. Each partition therefore holds little more than
``BLOCK`` rows, and state is carried across block boundaries so that results stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.scratch import materialize
from kerbline.toolkit.joins import join_null_safe
from kerbline.toolkit.layout import UNMEASURED, Partitioning

# With seconds as positions, a block is a calendar day.
BLOCK = 86_400


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged into the result for the whole group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of ``value``."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``, ignoring nulls."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``, ignoring nulls."""
    return MergeableAggregate(value, F.min, F.least)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    max_gap: int,
    columns: Sequence[str] = (),
    layout: Partitioning = UNMEASURED,
) -> DataFrame:
    """Add ``block`` and a ``prev_{name}`` lag column for the position and each of ``columns``.

    Lag values come from the key's previous row, and are null if the gap exceeds ``max_gap``.
    Rows near the end of a block are replicated into the next one, so only one shuffle is needed.
    """
    position = F.col(position_col)
    block_window = Window.partitionBy(*keys, "block").orderBy(position_col)
    is_within_gap = position - F.lag(position).over(block_window) <= max_gap
    lag_columns = {
        f"prev_{name}": F.when(is_within_gap, F.lag(name).over(block_window))
        for name in (position_col, *columns)
    }
    replicated = rows.withColumn(
        "block",
        F.explode(F.sequence(_block_id(position), _block_id(position + max_gap))),
    )
    replicated = layout.deal(replicated, *keys, "block")
    return replicated.withColumns(lag_columns).filter(
        F.col("block") == _block_id(position)
    )


def aggregate_sequences(
    lagged: DataFrame,
    keys: Sequence[str],
    position_col: str,
    max_gap: int,
    continues: Column,
    aggregates: Mapping[str, MergeableAggregate],
    constant_cols: Sequence[str] = (),
    min_span: int = 0,
) -> DataFrame:
    """Sessionize rows, returning one row per sequence with ``start``, ``end`` and ``aggregates``.

    ``lagged`` is the output of :func:`with_previous`. A row extends the current sequence if it has
    a previous row and ``continues`` is true. ``constant_cols`` must not change within a sequence.
    Sequences that span less than ``min_span`` are dropped.

    Sequences are pre-aggregated within each block. Only the segments that touch a block boundary,
    a few per block, are then merged in a single partition per key.
    """
    segments = (
        lagged.withColumn("start", _start_in_block(keys, position_col, continues))
        .groupBy(*keys, "block", "start", *constant_cols)
        .agg(
            F.max(position_col).alias("end"),
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()],
        )
    )
    is_complete = F.col("start").isNotNull() & (
        _block_id(F.col("end") + max_gap) == F.col("block")
    )
    meets_min_span = F.col("end") - F.col("start") >= min_span
    merge_keys = [*keys, *constant_cols, "lane"]
    return (
        segments.filter(meets_min_span | ~is_complete)
        .withColumn("lane", F.when(is_complete, F.col("block")))
        .withColumn(
            "start",
            F.max("start").over(_cumulative_window(merge_keys, F.col("end"), 0)),
        )
        .groupBy(*merge_keys, "start")
        .agg(
            F.max("end").alias("end"),
            *[
                agg.aggregate(F.col(name)).alias(name)
                for name, agg in aggregates.items()
            ],
        )
        .filter(meets_min_span)
        .drop("lane")
    )


def with_sequence_start(
    lagged: DataFrame, keys: Sequence[str], position_col: str, continues: Column
) -> DataFrame:
    """Add the ``start`` of each row's sequence, as defined by :func:`aggregate_sequences`."""
    labelled = materialize(
        lagged.withColumn("start", _start_in_block(keys, position_col, continues))
    )
    return _merge_preceding_blocks(
        labelled, keys, {"start": max_aggregate(F.col("start"))}, F.col("block")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, MergeableAggregate],
    backwards: bool = False,
    short_keys: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows (following rows if ``backwards``).

    The result is null where there are no such rows. Set ``short_keys`` only if no key has more than
    ``BLOCK`` rows. Otherwise ``rows`` is scanned a second time to carry results across blocks.
    """

    def build_running_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = _cumulative_window(
            partition_cols, _sort_order(position_col, backwards), -1
        )
        return {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }

    if short_keys:
        return rows.withColumns(build_running_columns(keys))
    with_block = rows.withColumn("block", _block_id(F.col(position_col)))
    partials = with_block.withColumns(build_running_columns([*keys, "block"]))
    return _merge_preceding_blocks(
        partials, keys, aggregates, _sort_order("block", backwards)
    ).drop("block")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add a 1-based ``row_number`` within each key, for any ordering. Materializes the rows."""
    # Range partitioning spreads a hot key over many tasks. The sorted row ids serve as positions.
    sorted_rows = rows.orderBy(*keys, *order_by).withColumn(
        "position", F.monotonically_increasing_id()
    )
    running_counts = with_running_aggregates(
        materialize(sorted_rows), keys, "position", {"row_number": total(F.lit(1))}
    )
    return running_counts.withColumn(
        "row_number", F.coalesce("row_number", F.lit(0)) + 1
    ).drop("position")


def _merge_preceding_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    block_order: Column,
) -> DataFrame:
    """Merge each aggregate column with its result over all preceding blocks of the same key."""
    window = _cumulative_window(keys, block_order, -1)
    carry_cols = {name: f"carried_{name}" for name in aggregates}
    per_block = rows.groupBy(*keys, "block").agg(
        *[
            agg.aggregate(agg.value).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ]
    )
    carryover = per_block.withColumns(
        {
            carry_col: aggregates[name].aggregate(F.col(carry_col)).over(window)
            for name, carry_col in carry_cols.items()
        }
    )
    merged = {
        name: aggregates[name].combine(F.col(name), F.col(carry_col))
        for name, carry_col in carry_cols.items()
    }
    return (
        join_null_safe(rows, carryover, [*keys, "block"])
        .withColumns(merged)
        .drop(*carry_cols.values())
    )


def _start_in_block(
    keys: Sequence[str], position_col: str, continues: Column
) -> Column:
    """Return the start position of a row's sequence, or null if it began in an earlier block."""
    extends_sequence = F.col(f"prev_{position_col}").isNotNull() & continues.eqNullSafe(
        True
    )
    position = F.col(position_col)
    return F.max(F.when(~extends_sequence, position)).over(
        _cumulative_window([*keys, "block"], position, 0)
    )


def _block_id(position: Column) -> Column:
    return F.call_function("div", position, F.lit(BLOCK)) - (position % BLOCK < 0).cast(
        "bigint"
    )


def _sort_order(name: str, backwards: bool) -> Column:
    return F.desc(name) if backwards else F.asc(name)


def _cumulative_window(
    partition_cols: Sequence[str], order_by: Column, frame_end: int
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
