"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.rows import empty_as_null
from kerbline.scratch import materialize_with_metrics


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns in ``schema``, adding any missing ones as typed nulls."""
    fields = StructType.fromDDL(schema)
    existing_cols = set(df.columns)
    null_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in fields
        if f.name not in existing_cols
    }
    return df.withColumns(null_cols).select(*fields.names)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can treat as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, as CSV cannot distinguish the two."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: empty_as_null(F.col(f"`{name}`")) for name in string_cols}
    )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, or None if there are none."""
    large_groups = (
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )
    large_groups, metrics = materialize_with_metrics(large_groups, groups=F.count("*"))
    return large_groups if metrics["groups"] else None
