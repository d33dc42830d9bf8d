"""GTFS feed I/O: CSV files with headers, such as ``routes.txt``, read by column name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.errors import MissingColumnsError, MissingInputError
from kerbline.functions.gtfs import DAY_COLUMNS
from kerbline.sources.csv_records import read_csv
from kerbline.sources.filesystem import Location
from kerbline.toolkit.frames import empty_strings_to_null

# All other columns remain strings, to preserve leading zeros (007) and literal codes such as NA.
INTEGER_COLUMNS = frozenset(
    {
        "route_type",
        "location_type",
        "wheelchair_boarding",
        "direction_id",
        "stop_sequence",
    }
    | set(DAY_COLUMNS)
)


@dataclass(frozen=True)
class GtfsFeed:
    """A directory of GTFS files. Each may also be a same-named directory of CSV part files."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        """Return whether the feed includes the given file, such as ``calendar``."""
        return Location(self.spark, self._file(name)).exists()

    def read(self, name: str, *required: str) -> DataFrame:
        """Read a file and validate that it has the ``required`` columns. Empty fields are null."""
        if not self.has(name):
            raise MissingInputError(f"no GTFS file at {self._file(name)}")
        raw_df = read_csv(self.spark, self._file(name))
        if missing := [column for column in required if column not in raw_df.columns]:
            raise MissingColumnsError(f"{self._file(name)} lacks {', '.join(missing)}")
        int_cols = [column for column in raw_df.columns if column in INTEGER_COLUMNS]
        df = raw_df.withColumns(
            {column: F.col(column).try_cast("bigint") for column in int_cols}
        )
        return empty_strings_to_null(df)

    def write(self, name: str, df: DataFrame) -> None:
        """Write a GTFS file, preserving quotes, line breaks and surrounding whitespace."""
        df.write.mode("overwrite").options(
            header=True,
            escape='"',
            quoteAll=True,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(self._file(name))

    def _file(self, name: str) -> str:
        return f"{self.path}/{name}.txt"
