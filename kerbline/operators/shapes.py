"""Track simplification and line shape inference from GPS fixes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock, geo
from kerbline.functions.geo import point_from_prefix
from kerbline.operators import movement
from kerbline.schemas import LINE_DIRECTION
from kerbline.scratch import IterationStore, materialize
from kerbline.shipping import ship_library
from kerbline.toolkit import grid
from kerbline.toolkit.joins import prepare_for_skew_join, materialize_lookup
from kerbline.toolkit.layout import Partitioning
from kerbline.toolkit.polylines import flag_kept

_AXES = ("lat", "lon")
_CELLS_PER_DEGREE = 5_000
_TYPICAL_LENGTH_QUANTILE = 0.8

# Locations below this fraction of a line's typical usage are treated as outliers.
_MIN_RELATIVE_USE = 0.25


def simplify_tracks(fixes: DataFrame, tolerance_m: float = 100) -> DataFrame:
    """Flag as ``kept`` the fewest fixes that preserve each run's shape within ``tolerance_m``."""
    ship_library(fixes.sparkSession)
    is_first = (F.col("ts_local") == F.col("run_start")).alias("is_first")
    runs = (
        movement.run_fixes(fixes.select(*movement.TRACK_COLUMNS))
        .repartition("prefixo", "run_start")
        .sortWithinPartitions("prefixo", "ts_local")
        .select("prefixo", "ts_local", "run_start", "lat", "lon", is_first)
    )
    output_schema = runs.withColumn("kept", F.lit(True)).schema
    return runs.mapInArrow(
        partial(flag_kept, tolerance_m=tolerance_m), output_schema
    ).drop("is_first")


def infer_line_shapes(
    fixes: DataFrame,
    spacing_m: float = 100,
    corridor_m: float = 400,
    refinements: int = 2,
) -> DataFrame:
    """Infer the path of each line and direction as ordered points, like a GTFS ``shapes.txt``.

    A reference run of typical length gives the initial shape. It sets the point order and direction
    of travel, but cuts corners between fixes. Each refinement projects the fixes of all runs within
    ``corridor_m`` onto the shape, and replaces it with their median position per ``spacing_m``
    interval. Medians make the result robust to diversions and GPS noise.
    """
    store = IterationStore(fixes.sparkSession, "shapes")
    tracks = store.save(
        fixes.select(*movement.TRACK_COLUMNS).dropna(subset=list(LINE_DIRECTION))
    )
    partitioning = movement.measure_vehicle_partitioning(tracks)
    snapped = {
        name: F.rint(F.col(name) * _CELLS_PER_DEGREE) / _CELLS_PER_DEGREE
        for name in _AXES
    }
    # Snapping to about 20 m bounds a line's row count by the area it covers, not by its history.
    location_counts = (
        tracks.withColumns(snapped).groupBy(*LINE_DIRECTION, *snapped).count()
    )
    # Co-partition locations and shapes so the refinements need no extra shuffle.
    location_counts = partitioning.deal(location_counts, *LINE_DIRECTION)
    shape = _number_shape_points(
        partitioning.deal(
            _select_reference_runs(tracks, spacing_m, partitioning), *LINE_DIRECTION
        )
    )
    for _ in range(refinements):
        shape = _number_shape_points(
            _refine_shape(shape, location_counts, spacing_m, corridor_m)
        )
    return shape.select(
        *LINE_DIRECTION, "point_no", "lat", "lon", "distance_m", "n_fixes"
    )


def _find_rare_cells(tracks: DataFrame) -> DataFrame:
    """Return the map cells that a line rarely visits, such as diversions and GPS jumps."""
    cell = geo.get_map_cell(point_from_prefix())
    binned = tracks.withColumns(cell)
    hour = F.floor(clock.to_epoch_seconds(F.col("ts_local")) / clock.HOUR_S)
    bus_hours = F.count_distinct("prefixo", hour)
    cell_usage = binned.groupBy(*LINE_DIRECTION, *cell).agg(bus_hours.alias("use"))
    typical_usage = cell_usage.groupBy(*LINE_DIRECTION).agg(
        F.percentile("use", 0.5, F.col("use")).alias("typical_use")
    )
    return materialize_lookup(
        cell_usage.join(typical_usage.hint("merge"), list(LINE_DIRECTION))
        .filter(F.col("use") < _MIN_RELATIVE_USE * F.col("typical_use"))
        .select(*LINE_DIRECTION, *cell)
    )


def _select_reference_runs(
    tracks: DataFrame, spacing_m: float, partitioning: Partitioning
) -> DataFrame:
    """Select a likely complete run per line and direction, downsampled to ``spacing_m``."""
    rare_cells = _find_rare_cells(tracks)

    def exclude_rare_cells(fixes: DataFrame) -> DataFrame:
        binned = fixes.withColumns(geo.get_map_cell(point_from_prefix()))
        return binned.join(rare_cells, rare_cells.columns, "left_anti").select(
            *tracks.columns
        )

    runs = movement.vehicle_runs(partitioning.gather(exclude_rare_cells(tracks)))
    runs = materialize(runs.filter(F.col("distance_m") > 0))
    typical_lengths = runs.groupBy(*LINE_DIRECTION).agg(
        F.percentile_approx("distance_m", _TYPICAL_LENGTH_QUANTILE).alias("typical_m")
    )
    length_deviation = F.abs(F.col("distance_m") - F.col("typical_m"))
    reference_runs = materialize_lookup(
        runs.join(prepare_for_skew_join(typical_lengths), list(LINE_DIRECTION))
        .groupBy(*LINE_DIRECTION)
        .agg(
            F.min(
                F.struct(length_deviation, "prefixo", "start_local", "end_local")
            ).alias("run")
        )
        .select("run.prefixo", "run.start_local", "run.end_local", *LINE_DIRECTION)
    )
    reference_fixes = (
        tracks.join(reference_runs, ["prefixo", *LINE_DIRECTION])
        .filter(F.col("ts_local").between(F.col("start_local"), F.col("end_local")))
        .transform(exclude_rare_cells)
        .withColumn("order", F.col("ts_local"))
    )
    first_fix = F.min(F.struct("ts_local", "lat", "lon"))
    return (
        _number_shape_points(reference_fixes)
        .groupBy(
            *LINE_DIRECTION, F.floor(F.col("distance_m") / spacing_m).alias("order")
        )
        .agg(
            first_fix["lat"].alias("lat"),
            first_fix["lon"].alias("lon"),
            F.count("*").alias("n_fixes"),
        )
    )


def _number_shape_points(points: DataFrame) -> DataFrame:
    """Number shape points by ``order`` and add their incoming segment and cumulative distance."""
    line_window = Window.partitionBy(*LINE_DIRECTION)
    ordered_window = line_window.orderBy("order")
    previous = {
        f"from_{name}": F.coalesce(F.lag(name).over(ordered_window), name)
        for name in _AXES
    }
    return (
        points.withColumns(
            {"point_no": F.row_number().over(ordered_window).cast("bigint"), **previous}
        )
        .withColumn(
            "step_m", geo.haversine_m(point_from_prefix("from_"), point_from_prefix())
        )
        .withColumn("distance_m", F.sum("step_m").over(ordered_window))
        .withColumn("length_m", F.sum("step_m").over(line_window))
    )


def _refine_shape(
    shape: DataFrame, location_counts: DataFrame, spacing_m: float, corridor_m: float
) -> DataFrame:
    """Replace a shape with weighted medians of nearby locations, including those past its ends."""
    segments = shape.withColumnsRenamed({"lat": "to_lat", "lon": "to_lon"})
    # A location in the corridor is at most this far from an interpolated site on its segment.
    search_radius_m = 1.5 * corridor_m
    cell_m = grid.search_cell_m(search_radius_m)
    segment_cells = grid.replicate_sites_to_cells(
        _interpolate_sites(segments, corridor_m), search_radius_m, cell_m
    )
    endpoint_columns = [f"{end}_{axis}" for end in ("from", "to") for axis in _AXES]
    segment = F.struct("distance_m", "step_m", "length_m", *endpoint_columns)
    segments_by_cell = (
        segment_cells.groupBy(*LINE_DIRECTION, "cell")
        .agg(F.sort_array(F.collect_set(segment)).alias("segments"))
        .groupBy(*LINE_DIRECTION)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "segments"))).alias(
                "by_cell"
            )
        )
    )
    fraction, offset_m = geo.project_on_segment(
        point_from_prefix(), point_from_prefix("from_"), point_from_prefix("to_")
    )
    along_track = F.col("along_m")
    offset = F.col("away_m")
    length = F.col("length_m")
    extended_distance = along_track + F.when(along_track <= 0, -offset).when(
        along_track >= length, offset
    ).otherwise(0)
    distance_bin = F.rint(extended_distance / spacing_m)
    return (
        location_counts.withColumn(
            "cell", grid.grid_cell_id(point_from_prefix(), cell_m)
        )
        .join(segments_by_cell.hint("merge"), list(LINE_DIRECTION))
        .select(
            *location_counts.columns,
            F.inline(F.try_element_at("by_cell", F.col("cell"))),
        )
        .withColumn("along_m", F.col("distance_m") - (1 - fraction) * F.col("step_m"))
        .withColumn("away_m", offset_m)
        .groupBy(*location_counts.columns)
        .agg(
            F.min_by(distance_bin, offset).alias("order"), F.min(offset).alias("away_m")
        )
        .filter(offset <= corridor_m)
        .groupBy(*LINE_DIRECTION, "order")
        .agg(
            *[F.percentile(name, 0.5, F.col("count")).alias(name) for name in _AXES],
            F.sum("count").alias("n_fixes"),
        )
        .withColumn(
            "typical_use", F.median("n_fixes").over(Window.partitionBy(*LINE_DIRECTION))
        )
        .filter(F.col("n_fixes") >= _MIN_RELATIVE_USE * F.col("typical_use"))
    )


def _interpolate_sites(segments: DataFrame, max_spacing_m: float) -> DataFrame:
    """Interpolate sites at most ``max_spacing_m`` apart on each segment, including endpoints."""
    n_intervals = F.floor(F.col("step_m") / max_spacing_m) + 1
    fraction = F.col("post") / n_intervals
    site_coords = {
        f"site_{axis}": (1 - fraction) * F.col(f"from_{axis}")
        + fraction * F.col(f"to_{axis}")
        for axis in _AXES
    }
    return segments.withColumn(
        "post", F.explode(F.sequence(F.lit(0), n_intervals))
    ).withColumns(site_coords)
