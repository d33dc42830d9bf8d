"""Exact medians for groups too large for Spark's built-in, which buffers each group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.toolkit.joins import join_null_safe, materialize_lookup


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: float
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values for even counts.

    A histogram identifies the bins containing the middle ranks, and only the distinct values in
    those bins are sorted. Choose ``bin_width`` to split the value range into a few thousand bins;
    it does not affect the result. ``df`` is scanned twice.
    """
    binned = df.dropna(subset=[value_col]).withColumn(
        "bin", F.floor(F.col(value_col) / bin_width)
    )
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("count").over(group_window)
    histogram = binned.groupBy(*keys, "bin").count()
    ranked = histogram.withColumns(
        {
            "below": F.sum("count").over(group_window.orderBy("bin")) - F.col("count"),
            "lower_rank": F.floor((group_size + 1) / 2),
            "upper_rank": F.floor(group_size / 2) + 1,
        }
    )
    median_bins = ranked.filter(
        "below < upper_rank AND below + count >= lower_rank"
    ).drop("count")

    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_col)
    candidates = (
        join_null_safe(binned, materialize_lookup(median_bins), [*keys, "bin"])
        .groupBy(*median_bins.columns, value_col)
        .count()
        .withColumn("last_rank", F.col("below") + F.sum("count").over(bin_window))
    )
    lower, upper = (
        F.min(F.when(F.col("last_rank") >= F.col(rank_col), F.col(value_col)))
        for rank_col in ("lower_rank", "upper_rank")
    )
    return candidates.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
