"""Detect bus bunching: vehicles on the same line and direction running close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import Point, point_from_prefix
from kerbline.schemas import HOUR, LINE_DIRECTION
from kerbline.scratch import IterationStore, materialize
from kerbline.toolkit import grid
from kerbline.toolkit.frames import find_large_groups
from kerbline.toolkit.joins import prepare_for_skew_join, join_where, materialize_lookup
from kerbline.toolkit.layout import Partitioning, estimate_task_count

# Maximum number of fixes per line, direction and poll to compare pairwise in an array column.
SMALL_POLL_THRESHOLD = 128

# A line's buses are sparse in any one poll, so wider search cells cut replication at little cost.
_CELL_FACTOR = 3

_POLL_KEYS = [*HOUR, "hr", *LINE_DIRECTION]


def bus_bunching(fixes: DataFrame, max_m: float = 200) -> DataFrame:
    """Count fixes with another bus within ``max_m`` at that poll, per line, direction and hour."""
    store = IterationStore(fixes.sparkSession, "polled")
    poll_fixes = store.save(
        fixes.dropna(subset=_POLL_KEYS).select(*_POLL_KEYS, "prefixo", "lat", "lon")
    )
    partitioning = Partitioning(estimate_task_count(poll_fixes, poll_fixes.count()))
    # Counting by key hash is cheap. A collision only sends a small poll to the slower grid path.
    hashed = poll_fixes.withColumn("poll", F.xxhash64(*_POLL_KEYS))
    large_polls = find_large_groups(hashed, ["poll"], SMALL_POLL_THRESHOLD)
    if large_polls is None:
        flagged = _flag_bunching_pairwise(hashed, max_m, partitioning)
    else:
        large_polls = materialize_lookup(large_polls)
        pairwise_flags = _flag_bunching_pairwise(
            hashed.join(large_polls, "poll", "left_anti"), max_m, partitioning
        )
        grid_flags = _flag_bunching_by_grid(
            hashed.join(large_polls, "poll", "left_semi").drop("poll"), max_m
        )
        flagged = pairwise_flags.unionByName(grid_flags)
    return flagged.groupBy(*HOUR, *LINE_DIRECTION).agg(
        F.count("*").alias("n_fixes"),
        F.count_if("bunched").alias("n_bunched"),
        F.count_distinct(F.when(F.col("bunched"), F.col("prefixo"))).alias(
            "n_bunched_vehicles"
        ),
        (F.count_if("bunched") / F.count("*")).alias("bunched_share"),
    )


def _flag_bunching_pairwise(
    fixes: DataFrame, max_m: float, partitioning: Partitioning
) -> DataFrame:
    def is_nearby_bus(other: Column) -> Column:
        other_point = Point(other["lat"], other["lon"])
        return (other["prefixo"] != F.col("prefixo")) & grid.in_range(
            point_from_prefix(), other_point, max_m
        )

    buses = F.collect_list(F.struct("prefixo", "lat", "lon"))
    # An hour has few small polls, so flagging and the hourly aggregation can share one shuffle.
    by_hour = partitioning.deal(fixes, *HOUR, *LINE_DIRECTION)
    with_buses = by_hour.withColumn(
        "buses", buses.over(Window.partitionBy(F.xxhash64(*_POLL_KEYS), *_POLL_KEYS))
    )
    return with_buses.select(
        *_POLL_KEYS, "prefixo", F.exists("buses", is_nearby_bus).alias("bunched")
    )


def _flag_bunching_by_grid(fixes: DataFrame, max_m: float) -> DataFrame:
    """Flag bunched fixes using a spatial grid, for polls of any size.

    Buses that share a small grid cell are flagged without a distance check. Only buses alone in
    their cell need a radius search, which avoids a pairwise join at crowded terminals.
    """
    clique_keys = [*_POLL_KEYS, "huddle"]
    cell_m = _CELL_FACTOR * grid.search_cell_m(max_m)
    cell_fixes = fixes.withColumn(
        "huddle", grid.clique_cell_id(point_from_prefix(), max_m)
    )
    cliques = cell_fixes.groupBy(*clique_keys).agg(
        (F.min("prefixo") < F.max("prefixo")).alias("bunched")
    )
    cell_fixes = materialize(
        cell_fixes.join(prepare_for_skew_join(cliques).hint("merge"), clique_keys)
    )

    fix_keys = [*_POLL_KEYS, "prefixo", "lat", "lon"]
    singletons = cell_fixes.filter("NOT bunched").select(*fix_keys).distinct()
    candidates = grid.as_sites(cell_fixes.select(*fix_keys)).withColumnRenamed(
        "prefixo", "other"
    )
    matched = join_where(
        singletons.withColumn("cell", grid.grid_cell_id(point_from_prefix(), cell_m)),
        grid.replicate_sites_to_cells(candidates, max_m, cell_m),
        [*_POLL_KEYS, "cell"],
        (F.col("prefixo") != F.col("other")) & grid.site_in_range(max_m),
        "left_semi",
    )
    is_bunched = F.col("bunched") | F.col("cell").isNotNull()
    return cell_fixes.join(matched, fix_keys, "left").select(
        *_POLL_KEYS, "prefixo", is_bunched.alias("bunched")
    )
