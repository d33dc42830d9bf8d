"""Slowly changing dimensions: the vehicle registry and line headsign history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import to_epoch_seconds
from kerbline.functions.rows import first_row
from kerbline.operators.summary import filter_timed_reports
from kerbline.schemas import LINE_DIRECTION, LINE_SIGNS

_CURRENT_STATE_COLUMNS = ("cod_linha", "sentido", "acessivel")
_HEADSIGN_COLUMNS = ("letreiro_origem", "letreiro_destino")


def vehicle_registry(positions: DataFrame, batch_id: int) -> DataFrame:
    """Return each vehicle in a batch with its first and last seen times and its latest state."""
    return merge_registry_entries(
        filter_timed_reports(positions).withColumns(
            {
                "first_seen": F.col("ts_local"),
                "last_seen": F.col("ts_local"),
                "n_reports": F.lit(1),
                "first_batch": F.lit(batch_id).cast("bigint"),
                "last_batch": F.lit(batch_id).cast("bigint"),
            }
        )
    )


def merge_registry_entries(entries: DataFrame) -> DataFrame:
    """Merge entries across batches into one per vehicle. Late data never overwrites newer state."""
    latest = first_row("age", *_CURRENT_STATE_COLUMNS)
    return (
        entries.withColumn("age", -to_epoch_seconds(F.col("last_seen")))
        .groupBy("prefixo")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_reports").alias("n_reports"),
            *[latest[name].alias(name) for name in _CURRENT_STATE_COLUMNS],
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )


def with_change_type(df: DataFrame, batch_id: int) -> DataFrame:
    """Label each row of an upserted table as inserted, updated or unchanged by the given batch."""
    change_type = (
        F.when(F.col("first_batch") == batch_id, "inserted")
        .when(F.col("last_batch") == batch_id, "updated")
        .otherwise("unchanged")
    )
    return df.withColumn("change", change_type).drop("first_batch", "last_batch")


def line_headsign_history(positions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of origin and destination headsigns per line and direction.

    Each day uses its most frequent headsign pair, so an occasional typo does not create a version.
    """
    most_frequent_headsigns = F.min(
        F.struct(-F.col("count"), F.struct(*_HEADSIGN_COLUMNS).alias("signs"))
    )["signs"]
    daily_headsigns = (
        positions.dropna(subset=list(LINE_SIGNS))
        .groupBy(*LINE_SIGNS, "dt")
        .count()
        .groupBy(*LINE_DIRECTION, "dt")
        .agg(most_frequent_headsigns.alias("signs"))
    )
    # Window partitions stay small: each line and direction now has one row per day.
    line_window = Window.partitionBy(*LINE_DIRECTION)
    date_window = line_window.orderBy("dt")
    return (
        daily_headsigns.withColumn(
            "is_new", ~F.col("signs").eqNullSafe(F.lag("signs").over(date_window))
        )
        .withColumn("version", F.count_if("is_new").over(date_window))
        .groupBy(*LINE_DIRECTION, "version", "signs")
        .agg(F.min("dt").alias("valid_from"), F.count("*").alias("n_days"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(line_window.orderBy("version"))
        )
        .select(
            *LINE_DIRECTION, "version", "signs.*", "valid_from", "valid_to", "n_days"
        )
    )
