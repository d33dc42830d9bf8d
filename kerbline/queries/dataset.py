"""Read a directory of Parquet tables for one bus network and seed temporary lakes from it.

* ``positions.parquet``: the archive of flattened positions.
* ``snapshot_files.parquet``: raw documents with their bronze path and arrival time.
* ``feed_polls.parquet``: the collector's log of poll attempts.
* ``gtfs_{routes,stops,trips,stop_times,calendar}.parquet``: the timetable.
* ``gazetteer.parquet``: cached reverse geocoding responses.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from kerbline import schemas
from kerbline.operators.movement import measure_vehicle_partitioning, clean_fixes
from kerbline.operators.timetable import Timetable
from kerbline.scratch import new_folder
from kerbline.sources.lake import Lake
from kerbline.sources.tables import Table
from kerbline.toolkit.frames import empty_frame
from kerbline.toolkit.layout import Partitioning
from kerbline.toolkit.parallel import run_concurrently


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables under ``path``. Only the tables that a query reads need to exist."""

    spark: SparkSession
    path: str

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, limited to the columns in ``schema`` if one is given."""
        return Table(self.spark, f"{self.path}/{name}.parquet", schema).read()

    def positions(self) -> DataFrame:
        """Read the positions archive."""
        return self.table("positions", schemas.POSITIONS)

    @cached_property
    def layout(self) -> Partitioning:
        """Partitioning for the positions and the fixes and stop visits derived from them."""
        return measure_vehicle_partitioning(self.positions())

    def fixes(self) -> DataFrame:
        """Read the positions, deduplicated to one valid GPS fix per bus and timestamp."""
        return clean_fixes(self.positions(), self.layout)

    def documents(self) -> DataFrame:
        """Read the raw documents."""
        return self.table("snapshot_files", schemas.DOCUMENTS)

    def polls(self) -> DataFrame:
        """Read the collector's poll log."""
        return self.table("feed_polls", schemas.POLLS)

    def gazetteer(self) -> DataFrame:
        """Read the cached reverse geocoding responses."""
        return self.table("gazetteer", schemas.GAZETTEER)

    def stops(self) -> DataFrame:
        """Read the stop IDs, coordinates and parent stations."""
        return self.table("gtfs_stops", schemas.GTFS["stops"])

    def timetable(self, *also: str) -> Timetable:
        """Read trips, stop times and the GTFS tables named in ``also``. Other tables are left empty."""
        return Timetable(
            **{
                name: (
                    self.table(f"gtfs_{name}", schema)
                    if name in ("trips", "stop_times", *also)
                    else empty_frame(self.spark, schema)
                )
                for name, schema in schemas.GTFS.items()
            }
        )

    def empty_lake(self) -> Lake:
        """Create an empty temporary lake scoped to the Spark application."""
        return Lake(self.spark, new_folder(self.spark, "lake"))

    def lake_with_bronze(self) -> Lake:
        """Create a lake with the raw documents loaded into bronze."""
        lake = self.empty_lake()
        lake.bronze.add(self.documents())
        return lake

    def lake_with_feed(self, *table_names: str) -> Lake:
        """Create a lake with the given tables exported to its GTFS feed as CSV files."""
        lake = self.empty_lake()
        exports = {
            n: partial(lake.gtfs.write, n, self.table(f"gtfs_{n}")) for n in table_names
        }
        run_concurrently(self.spark, exports)
        return lake
