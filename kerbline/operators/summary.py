"""Enrich positions with calendar attributes and aggregate them per line, direction and hour.

``dt``, ``hh`` and ``periodo_dia`` are based on the collector's poll time, while ``dia_semana`` and
``tipo_dia`` are based on the event time reported by the vehicle. A stale report from another
weekday therefore produces a separate summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import clock
from kerbline.functions.rows import evaluate_once

_LINE_HOUR_KEY = (
    *schemas.HOUR,
    "cod_linha",
    "letreiro_origem",
    "letreiro_destino",
    "sentido",
)


def with_local_time(
    positions: DataFrame,
    utc_offset_hours: int = clock.UTC_OFFSET_HOURS,
    strict: bool = False,
) -> DataFrame:
    """Add ``ts_utc`` and ``ts_local``. Unparseable times become null, or fail if ``strict``."""
    ts_utc = evaluate_once(clock.position_time(F.col("ts_posicao"), strict))
    ts_local = clock.utc_to_local(F.col("ts_utc"), utc_offset_hours)
    return positions.withColumn("ts_utc", ts_utc).withColumn("ts_local", ts_local)


def filter_timed_reports(positions: DataFrame) -> DataFrame:
    """Keep positions with a vehicle ID and a valid timestamp, and add ``ts_local``."""
    with_vehicle_id = positions.filter(F.col("prefixo").isNotNull())
    return with_local_time(with_vehicle_id).filter(F.col("ts_utc").isNotNull())


def enrich_positions(
    positions: DataFrame,
    utc_offset_hours: int = clock.UTC_OFFSET_HOURS,
    strict: bool = False,
) -> DataFrame:
    """Replace the feed time ``hr`` with local time, weekday, day type and period of day."""
    ts_local = F.col("ts_local")
    return with_local_time(positions.drop("hr"), utc_offset_hours, strict).withColumns(
        {
            "minuto_local": clock.minute_label(ts_local),
            "dia_semana_num": clock.weekday_number(ts_local),
            "dia_semana": clock.weekday_name(ts_local),
            "tipo_dia": clock.day_type(ts_local),
            "periodo_dia": clock.day_period(F.col("hh")),
        }
    )


def vehicle_sightings(
    positions: DataFrame,
    utc_offset_hours: int = clock.UTC_OFFSET_HOURS,
    strict: bool = False,
) -> DataFrame:
    """Pre-aggregate positions to one row per summary key and bus.

    Distinct bus counts are not additive, but sightings from any number of batches can be unioned
    and aggregated exactly.
    """
    return (
        with_local_time(positions, utc_offset_hours, strict)
        .groupBy(*_LINE_HOUR_KEY, F.dayofweek("ts_local").alias("weekday"), "prefixo")
        .agg(
            F.count("*").alias("n_records"),
            F.min("ts_local").alias("first_local"),
            F.max("ts_local").alias("last_local"),
        )
    )


def summarise_sightings(sightings: DataFrame) -> DataFrame:
    """Count distinct buses and records per summary key, and add calendar labels."""
    measures = {
        "qtd_veiculos_distintos": F.count_distinct("prefixo"),
        "qtd_registros": F.sum("n_records"),
        "primeira_posicao_local": F.min("first_local"),
        "ultima_posicao_local": F.max("last_local"),
    }
    labels = {
        "dia_semana": clock.weekday_name(F.col("primeira_posicao_local")),
        "tipo_dia": clock.day_type(F.col("primeira_posicao_local")),
        "periodo_dia": clock.day_period(F.col("hh")),
    }
    return (
        sightings.groupBy(*_LINE_HOUR_KEY, "weekday")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumns(labels)
        .select(*schemas.SUMMARY_KEY, *measures)
    )


def hourly_summary(
    positions: DataFrame,
    utc_offset_hours: int = clock.UTC_OFFSET_HOURS,
    strict: bool = False,
) -> DataFrame:
    """Aggregate positions per line, headsigns, direction and hour.

    Returns the distinct bus count, record count, and first and last report times. Reports are not
    deduplicated across polls, because telemetry intensity depends on counting every occurrence.
    """
    return summarise_sightings(vehicle_sightings(positions, utc_offset_hours, strict))
