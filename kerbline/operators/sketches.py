"""Bounded-size summaries: approximate distinct counts, quantiles and heavy-hitter map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.geo import is_located, get_map_cell, point_from_prefix
from kerbline.functions.rows import evaluate_once
from kerbline.operators.fleet import filter_valid_dates
from kerbline.operators.summary import with_local_time
from kerbline.scratch import materialize_with_metrics

# 2^14 HyperLogLog registers take about 8 KB and have a standard error below 1%.
SKETCH_LG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
AGE_QUANTILES = {"p50_age_s": 0.5, "p90_age_s": 0.9, "p99_age_s": 0.99}


def daily_fleet_sketches(positions: DataFrame) -> DataFrame:
    """Build a record count and mergeable HLL sketches of buses and reports per line and day."""
    # Hash the inputs because sketches ignore empty strings.
    report_hash = F.when(
        F.col("ts_posicao").isNotNull(), F.xxhash64("prefixo", "ts_posicao")
    )
    return filter_valid_dates(
        positions.dropna(subset=["cod_linha", "prefixo"])
        .groupBy("dt", "cod_linha")
        .agg(
            F.hll_sketch_agg(F.xxhash64("prefixo"), SKETCH_LG_K).alias("vehicles"),
            F.hll_sketch_agg(report_hash, SKETCH_LG_K).alias("reports"),
            F.count("*").alias("qtd_registros"),
        )
    )


def trailing_fleet(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct buses and reports in a trailing window for each line and day with data."""
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(
            F.date_add("date", F.col("age")).cast("string").alias("dt"), "cod_linha"
        )
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("est_vehicles"),
            F.hll_sketch_estimate(F.hll_union_agg("reports")).alias("est_reports"),
            F.sum("qtd_registros").alias("qtd_registros"),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def report_age(positions: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of report age at the poll minute, per line."""
    poll_time = clock.parse_poll_time(F.col("dt"), F.col("hh"), F.col("hr"))
    quantiles = F.percentile_approx(
        "age", list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_local_time(positions.filter(F.col("cod_linha").isNotNull()))
        .withColumn(
            "age", evaluate_once((poll_time - F.col("ts_local")).cast("bigint"))
        )
        .filter(F.col("age").isNotNull())
        .groupBy("cod_linha")
        .agg(
            F.count("*").alias("n_reports"),
            *[quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)],
            F.max("age").alias("max_age_s"),
        )
    )


def busy_cells(positions: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Find map cells with at least ``1 / share_denominator`` of all reports with valid coordinates.

    The number of cells is bounded by the service area and counts are aggregated map-side, so a
    sketch would save nothing and ``est_rows`` is exact.
    """
    cell = get_map_cell(point_from_prefix())
    valid_positions = positions.filter(is_located(point_from_prefix())).withColumns(
        cell
    )
    counts, metrics = materialize_with_metrics(
        valid_positions.groupBy(*cell).agg(F.count("*").alias("est_rows")),
        n_total=F.sum("est_rows"),
    )
    counts = counts.withColumn("n_total", F.lit(metrics["n_total"]).cast("bigint"))
    return counts.filter(F.col("est_rows") * share_denominator >= F.col("n_total"))
