"""Binary search in sorted array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame, array_col: str, value_col: str, max_length: int
) -> DataFrame:
    """Add the last element <= ``value_col`` as ``before`` and the first greater one as ``after``.

    ``earlier`` is the element preceding ``before``. Each is null if no such element exists. Every
    binary search step is a separate column expression so that the search benefits from codegen;
    Spark's higher-order array functions would interpret a lambda for each element.
    """
    insertion_index = F.col("n_passed")
    df = df.withColumn("n_passed", F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        can_advance = F.get(array_col, insertion_index + (step - 1)) <= F.col(value_col)
        df = df.withColumn(
            "n_passed", insertion_index + F.when(can_advance, step).otherwise(0)
        )
    offsets = {"earlier": 2, "before": 1, "after": 0}
    neighbours = {
        name: F.get(array_col, insertion_index - offset)
        for name, offset in offsets.items()
    }
    return df.withColumns(neighbours).drop("n_passed")
