"""Exact aggregates over the sites within a radius of each point, without checking every pair.

Points and sites are bucketed into small grid cells, which are paired by one distance join. A site
cell that is fully within range of a point cell is aggregated once for all of its points. Row-level
distances are computed only for cell pairs that straddle the radius boundary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import EARTH_RADIUS_M, to_cartesian, point_from_prefix
from kerbline.scratch import materialize
from kerbline.toolkit import grid
from kerbline.toolkit.joins import prepare_for_skew_join

_CELLS_PER_RADIUS = 12
_SMALLEST_CELL_M = 8
_POINT_COLUMNS = ["lat", "lon", "own_cell"]


def totals_in_range(
    points: DataFrame, sites: DataFrame, label_col: str, radius_m: float
) -> DataFrame:
    """Return the total ``weight`` and ``n_labels`` of the sites within range of each point.

    ``points`` must be distinct. ``n_labels`` counts distinct labels. Null weights and labels are
    ignored.
    """
    cell_m = max(radius_m / _CELLS_PER_RADIUS, _SMALLEST_CELL_M)
    points = points.withColumn(
        "own_cell", grid.grid_cell_id(point_from_prefix(), cell_m)
    )
    sites = sites.groupBy("site_lat", "site_lon", label_col).agg(
        F.sum("weight").alias("weight")
    )
    sites = sites.withColumn(
        "site_own_cell", grid.grid_cell_id(point_from_prefix("site_"), cell_m)
    )
    cell_pairs = materialize(_cell_pairs(points, sites, radius_m, cell_m))

    def sum_by_label(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, label_col).agg(F.sum("weight").alias("weight"))

    interior = cell_pairs.filter("whole").join(
        sum_by_label(sites, "site_own_cell"), "site_own_cell"
    )
    interior = sum_by_label(interior, "own_cell")
    boundary_matches = (
        points.join(cell_pairs.filter("NOT whole"), "own_cell")
        .join(prepare_for_skew_join(sites), "site_own_cell")
        .filter(grid.site_in_range(radius_m))
    )
    interior_labels = interior.select(
        "own_cell", label_col, F.lit(True).alias("counted")
    )
    boundary_totals = (
        sum_by_label(boundary_matches, *_POINT_COLUMNS)
        .join(prepare_for_skew_join(interior_labels), ["own_cell", label_col], "left")
        .withColumn(
            "n_labels", (F.isnotnull(label_col) & F.isnull("counted")).cast("bigint")
        )
    )
    interior_totals = interior.groupBy("own_cell").agg(
        F.sum("weight").alias("weight"), F.count(label_col).alias("n_labels")
    )
    return (
        points.join(prepare_for_skew_join(interior_totals), "own_cell", "left")
        .unionByName(boundary_totals.drop(label_col, "counted"))
        .groupBy("lat", "lon")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("weight", "n_labels")
            ]
        )
    )


def _cell_pairs(
    points: DataFrame, sites: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Return candidate cell pairs, with ``whole`` marking those that are fully within range."""

    def build_bounding_boxes(df: DataFrame, prefix: str) -> DataFrame:
        axes = to_cartesian(point_from_prefix(prefix))
        representative = F.min(F.struct(*point_from_prefix(prefix)))
        return df.groupBy(f"{prefix}own_cell").agg(
            *[
                representative[f"{prefix}{axis}"].alias(f"{prefix}{axis}")
                for axis in ("lat", "lon")
            ],
            F.array(*map(F.min, axes)).alias(f"{prefix}low"),
            F.array(*map(F.max, axes)).alias(f"{prefix}high"),
        )

    axis_gaps = [
        (
            F.col("site_low")[i] - F.col("high")[i],
            F.col("low")[i] - F.col("site_high")[i],
        )
        for i in range(3)
    ]
    min_distance_m = F.sqrt(
        sum(F.greatest(*gaps, F.lit(0.0)) ** 2 for gaps in axis_gaps)
    )
    max_distance_m = F.sqrt(sum(F.least(*gaps) ** 2 for gaps in axis_gaps))
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    # Pad the join radius: a cell's representative row is less than two cell widths from the others.
    return (
        grid.join_within_radius(
            build_bounding_boxes(points, ""),
            build_bounding_boxes(sites, "site_"),
            radius_m + 4 * cell_m,
        )
        .filter(min_distance_m <= chord_m + grid.TOLERANCE_M)
        .select(
            "own_cell",
            "site_own_cell",
            (max_distance_m < chord_m - grid.TOLERANCE_M).alias("whole"),
        )
    )
