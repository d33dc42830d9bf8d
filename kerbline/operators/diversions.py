"""Detect off-route GPS fixes caused by diversions, incorrect headsigns or tracker errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import geo
from kerbline.functions.geo import point_from_prefix
from kerbline.operators.schedule import path_segments
from kerbline.operators.timetable import Timetable
from kerbline.scratch import materialize
from kerbline.toolkit.dual_tree import Axis
from kerbline.toolkit.joins import prepare_for_skew_join, join_where
from kerbline.toolkit.nearest import shortlist

# Segments are indexed in pieces of about 1 km, or longer if needed to stay within _MAX_PIECES.
_PIECE_DEGREES = 0.01
_MAX_PIECES = 64

# Fast-path limits: pieces checked per line and map cell, and map cells covered per piece.
_FAST_PATH_MAX_PIECES = 32
_FAST_PATH_MAX_PIECE_CELLS = 64


def find_off_route_fixes(
    fixes: DataFrame, timetable: Timetable, max_m: float = 200
) -> DataFrame:
    """Find fixes more than ``max_m`` from every straight segment between their line's stops.

    A fast path rules out most fixes by checking a few segments near their map cell. The rest are
    checked by exact distance to the whole route, so the fast path never changes the result.
    """
    pieces = materialize(_subdivide_segments(_get_line_segments(timetable)))
    distance = geo.project_on_segment(
        point_from_prefix(), point_from_prefix("from_"), point_from_prefix("to_")
    ).distance_m
    cell = geo.get_map_cell(point_from_prefix())
    cell_fixes = fixes.select(
        "prefixo", "ts_local", "cod_linha", "lat", "lon"
    ).withColumns(cell)
    cell_index = prepare_for_skew_join(_index_pieces_by_cell(pieces, max_m))
    candidates = join_where(
        cell_fixes, cell_index, ["cod_linha", *cell], distance <= max_m, "left_anti"
    )
    candidates = candidates.drop(*cell)
    metres_per_degree_lon = geo.metres_per_degree_east(F.col("lat"))
    axes = [
        Axis(F.col("lat"), F.col("low_lat"), F.col("high_lat"), geo.METRES_PER_DEGREE),
        Axis(F.col("lon"), F.col("low_lon"), F.col("high_lon"), metres_per_degree_lon),
    ]
    return (
        shortlist(candidates, pieces, ["cod_linha"], axes)
        .groupBy(*candidates.columns)
        .agg(F.min(distance).alias("distance_m"))
        .filter(F.col("distance_m") > max_m)
    )


def _get_line_segments(timetable: Timetable) -> DataFrame:
    """Return each line's distinct segments, ignoring direction of travel."""
    endpoints = [
        F.struct(point.lat.alias("lat"), point.lon.alias("lon"))
        for point in (point_from_prefix("from_"), point_from_prefix())
    ]
    return (
        path_segments(timetable, timetable.listed_calls)
        .select(
            "route_id",
            F.least(*endpoints).alias("one"),
            F.greatest(*endpoints).alias("other"),
        )
        .distinct()
        .join(timetable.route_lines, "route_id")
        .select("cod_linha", "one.*", "other.*")
        .toDF("cod_linha", "from_lat", "from_lon", "to_lat", "to_lon")
        .distinct()
    )


def _subdivide_segments(segments: DataFrame) -> DataFrame:
    """Cover each segment with small bounding boxes, since one box fits a long diagonal poorly."""
    spans = {
        axis: F.col(f"to_{axis}") - F.col(f"from_{axis}") for axis in ("lat", "lon")
    }
    target_pieces = (
        F.floor(F.greatest(*map(F.abs, spans.values())) / _PIECE_DEGREES) + 1
    )
    bounds = {}
    for axis, span in spans.items():
        start = F.col(f"from_{axis}") + span * F.col("piece") / F.col("n_pieces")
        end = start + span / F.col("n_pieces")
        bounds |= {
            f"low_{axis}": F.least(start, end),
            f"high_{axis}": F.greatest(start, end),
        }
    return (
        segments.withColumn("n_pieces", F.least(target_pieces, F.lit(_MAX_PIECES)))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)))
        .withColumns(bounds)
        .drop("piece", "n_pieces")
    )


def _index_pieces_by_cell(pieces: DataFrame, margin_m: float) -> DataFrame:
    """Build the fast-path index: a capped sample of small nearby pieces per line and map cell."""
    margin_deg = margin_m / geo.METRES_PER_DEGREE
    min_cell = geo.get_map_cell(
        geo.Point(*[coord - margin_deg for coord in point_from_prefix("low_")])
    )
    max_cell = geo.get_map_cell(
        geo.Point(*[coord + margin_deg for coord in point_from_prefix("high_")])
    )
    n_rows, n_columns = (max_cell[name] - min_cell[name] + 1 for name in min_cell)
    cell_pieces = pieces.filter(n_rows * n_columns <= _FAST_PATH_MAX_PIECE_CELLS)
    for name in min_cell:
        cell_pieces = cell_pieces.withColumn(
            name, F.explode(F.sequence(min_cell[name], max_cell[name]))
        )
    sample_window = Window.partitionBy("cod_linha", *min_cell).orderBy(
        F.xxhash64(*pieces.columns)
    )
    ranked = cell_pieces.withColumn("place", F.row_number().over(sample_window))
    return ranked.filter(F.col("place") <= _FAST_PATH_MAX_PIECES)
