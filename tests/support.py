"""Helpers for building test data and comparing tables."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline import schemas
from kerbline.operators.timetable import Timetable

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def timetable(spark: SparkSession, **tables: Iterable[tuple]) -> Timetable:
    return Timetable(
        **{
            name: make_df(spark, ddl, tables.get(name, []))
            for name, ddl in schemas.GTFS.items()
        }
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def format_utc_timestamp(local_time: datetime) -> str:
    return f"{local_time + timedelta(hours=3):%Y-%m-%dT%H:%M:%SZ}"


def make_position(
    vehicle_id: str | None, local_time: datetime, **overrides: Any
) -> dict[str, Any]:
    """Build a position record with a fixed location and no reporting lag, then apply ``overrides``."""
    return {
        "dt": f"{local_time:%Y-%m-%d}",
        "hh": f"{local_time:%H}",
        "hr": f"{local_time:%H:%M}",
        "cod_linha": "L1",
        "letreiro_origem": "CENTRO",
        "letreiro_destino": "NORTE",
        "sentido": 1,
        "prefixo": vehicle_id,
        "acessivel": True,
        "ts_posicao": format_utc_timestamp(local_time),
        **offset_coordinates(0, 0),
        **overrides,
    }


def offset_coordinates(
    east_m: float, north_m: float, lat: float = -20, lon: float = -45
) -> dict[str, float]:
    """Return the coordinates at an offset in metres from a base point."""
    lon_offset = east_m / METRES_PER_DEGREE / math.cos(math.radians(lat))
    return {
        "lat": lat + north_m / METRES_PER_DEGREE,
        "lon": (lon + lon_offset + 180) % 360 - 180,
    }


def make_snapshot(*positions: Mapping[str, Any]) -> str:
    """Serialize position records as a JSON snapshot in the feed's format."""
    lines = [
        {
            "c": row["cod_linha"],
            "sl": row["sentido"],
            "lt0": row["letreiro_origem"],
            "lt1": row["letreiro_destino"],
            "vs": [
                {
                    "p": row["prefixo"],
                    "a": row["acessivel"],
                    "ta": row["ts_posicao"],
                    "py": row["lat"],
                    "px": row["lon"],
                }
            ],
        }
        for row in positions
    ]
    return json.dumps({"hr": positions[0]["hr"], "l": lines}, ensure_ascii=False)


def make_snapshot_path(local_time: datetime, feed: str = "f1") -> str:
    return f"dt={local_time:%Y-%m-%d}/hh={local_time:%H}/posicao_{local_time:%Y%m%d_%H%M%S}_{feed}.json"


def haversine_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    hav_lat = math.sin((lat_b - lat_a) / 2) ** 2
    hav_lon = math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(hav_lat + math.cos(lat_a) * math.cos(lat_b) * hav_lon))
    )


def segment_distance_m(
    point: tuple[float, float], *endpoints: tuple[float, float]
) -> float:
    """Return the point-to-segment distance in metres, using a planar projection centred on the point."""
    metres_per_lon_degree = 111_195 * math.cos(math.radians(point[0]))
    (x1, y1), (x2, y2) = (
        ((lon - point[1]) * metres_per_lon_degree, (lat - point[0]) * 111_195)
        for lat, lon in endpoints
    )
    dx, dy = x2 - x1, y2 - y1
    if x1 * dx + y1 * dy < 0 < x2 * dx + y2 * dy:
        return abs(x1 * y2 - x2 * y1) / math.hypot(dx, dy)
    return min(math.hypot(x1, y1), math.hypot(x2, y2))


def brute_force_min_vertices(
    track: list[tuple[float, float]], tolerance_m: float
) -> int:
    """Return the minimum vertex count of a simplified track by checking every candidate segment."""
    min_vertices = [1]
    for end in range(1, len(track)):
        min_vertices.append(min_vertices[-1] + 1)
        for start in range(end - 1):
            errors = (
                segment_distance_m(point, track[start], track[end])
                for point in track[start:end]
            )
            if min_vertices[start] + 1 < min_vertices[end] and all(
                error <= tolerance_m for error in errors
            ):
                min_vertices[end] = min_vertices[start] + 1
    return min_vertices[-1]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Map the Parquet files under a directory to their modification times."""
    files = Path(directory).rglob("*.parquet")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a dataset directory."""
    connection = duckdb.connect()
    for table_path in Path(dataset_dir).glob("*.parquet"):
        file_glob = (
            f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
        )
        connection.read_parquet(file_glob).create_view(table_path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*[column.to_pylist() for column in sorted_table.columns])


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
