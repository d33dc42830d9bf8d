"""Active fleet metrics: counts, peaks, rankings and deviations from the baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.measures import safe_divide
from kerbline.functions.rows import evaluate_once
from kerbline.operators.summary import filter_timed_reports
from kerbline.schemas import HOUR, LINE_DIRECTION
from kerbline.scratch import materialize
from kerbline.toolkit.layout import measure_partitioning

ROLLUP_LEVELS = {
    "network": (),
    "day": ("dt",),
    "hour": ("dt", "hh"),
    "line": ("cod_linha",),
    "line_day": ("dt", "cod_linha"),
}


def count_hourly_fleet(positions: DataFrame, *keys: str) -> DataFrame:
    """Count distinct vehicles as ``frota_ativa``, grouped by collection hour and ``keys``."""
    return positions.groupBy(*HOUR, *keys).agg(
        F.count_distinct("prefixo").alias("frota_ativa")
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse the ``dt`` partition value into ``date`` and drop rows where it is invalid."""
    parsed = df.withColumn("date", evaluate_once(clock.parse_iso_date(F.col("dt"))))
    return parsed.filter(F.col("date").isNotNull())


def compute_fleet_rollup(positions: DataFrame) -> DataFrame:
    """Count distinct vehicles and lines at each level in ``ROLLUP_LEVELS``.

    Distinct counts are not additive: summing hourly counts would count a vehicle once for every
    hour and line.
    """
    dimensions = (*HOUR, "cod_linha")

    def grouping_id(keys: tuple[str, ...]) -> int:
        return int("".join("0" if name in keys else "1" for name in dimensions), 2)

    labels = [
        F.when(F.grouping_id() == grouping_id(keys), level)
        for level, keys in ROLLUP_LEVELS.items()
    ]
    # Grouping sets replicate every row once per level, so pre-aggregate to vehicle-hours.
    vehicle_hours = positions.groupBy(*dimensions, "prefixo").count()
    return (
        vehicle_hours.groupingSets(
            [list(keys) for keys in ROLLUP_LEVELS.values()], *dimensions
        )
        .agg(
            F.coalesce(*labels).alias("level"),
            F.count_distinct("prefixo").alias("frota_ativa"),
            F.count_distinct("cod_linha").alias("n_lines"),
            F.sum("count").alias("qtd_registros"),
        )
        .select("level", *dimensions, "frota_ativa", "n_lines", "qtd_registros")
    )


def peak_fleet(positions: DataFrame) -> DataFrame:
    """Compute the maximum number of vehicles in a single poll, per line and day."""
    line_day_keys = ("dt", "cod_linha")
    valid_positions = positions.dropna(subset=["cod_linha", "prefixo", "hr"])
    poll_keys = (*line_day_keys, "hh", "hr")
    partitioning = measure_partitioning(valid_positions, *poll_keys)
    polls = (
        partitioning.gather(valid_positions)
        .groupBy(*poll_keys)
        .agg(F.count_distinct("prefixo").alias("vehicles"))
    )
    polls = partitioning.deal(polls, *line_day_keys)
    peaks = polls.groupBy(*line_day_keys).agg(
        F.count("*").alias("n_polls"),
        F.max("vehicles").alias("peak_vehicles"),
        F.min(F.struct(-F.col("vehicles"), "hh", "hr"))["hr"].alias("peak_hr"),
        F.avg("vehicles").alias("mean_vehicles"),
    )
    daily_fleet = valid_positions.groupBy(*line_day_keys).agg(
        F.count_distinct("prefixo").alias("day_vehicles")
    )
    return peaks.join(daily_fleet.hint("merge"), list(line_day_keys))


def rank_busiest_lines(positions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` lines by vehicle-hours for each day type and period of day."""
    period_keys = ["tipo_dia", "periodo_dia"]
    lines = (
        filter_timed_reports(positions.filter(F.col("cod_linha").isNotNull()))
        .select(
            clock.day_type(F.col("ts_local")).alias("tipo_dia"),
            "cod_linha",
            "prefixo",
            *HOUR,
        )
        .distinct()
        .groupBy(
            "tipo_dia", clock.day_period(F.col("hh")).alias("periodo_dia"), "cod_linha"
        )
        .agg(F.count("*").alias("vehicle_hours"))
    )
    totals = lines.groupBy(*period_keys).agg(F.sum("vehicle_hours").alias("all_hours"))
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy(*period_keys).orderBy(
        F.desc("vehicle_hours"), "cod_linha"
    )
    top_lines = lines.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    # Safe to broadcast: at most 12 rows (3 day types x 4 periods).
    return top_lines.join(F.broadcast(totals), period_keys).select(
        *period_keys,
        F.col("place").cast("bigint"),
        "cod_linha",
        "vehicle_hours",
        safe_divide(F.col("vehicle_hours"), F.col("all_hours")).alias("share"),
    )


def compute_accessible_fleet_share(positions: DataFrame) -> DataFrame:
    """Compute the share of wheelchair-accessible vehicles per line, direction and hour.

    A vehicle is accessible if any of its reports in the hour is flagged accessible. Vehicles whose
    flag is always null are excluded from the share.
    """
    return (
        positions.filter(F.col("prefixo").isNotNull())
        .groupBy(*HOUR, *LINE_DIRECTION, "prefixo")
        .agg(F.bool_or("acessivel").alias("accessible"))
        .groupBy(*HOUR, *LINE_DIRECTION)
        .agg(
            F.count("*").alias("frota_ativa"),
            F.count_if("accessible").alias("n_accessible"),
            F.count_if(F.isnull("accessible")).alias("n_unknown"),
            safe_divide(F.count_if("accessible"), F.count("accessible")).alias(
                "accessible_share"
            ),
        )
    )


def compare_fleet_week_over_week(positions: DataFrame) -> DataFrame:
    """Compare each line's hourly fleet with the same hour seven days earlier.

    ``previous_fleet`` is 0 if that hour has data but none for the line, and null if the hour has
    no data at all.
    """
    hourly_fleet = materialize(
        filter_valid_dates(count_hourly_fleet(positions, *LINE_DIRECTION))
    )
    previous_week = hourly_fleet.select(
        F.date_add("date", 7).alias("date"),
        "hh",
        *LINE_DIRECTION,
        F.col("frota_ativa").alias("seen_fleet"),
    )
    collected_hours = previous_week.select(
        "date", "hh", F.lit(0).alias("unseen_fleet")
    ).distinct()
    previous_fleet = F.coalesce("seen_fleet", "unseen_fleet")
    difference = F.col("frota_ativa") - previous_fleet
    return (
        hourly_fleet.dropna(subset=list(LINE_DIRECTION))
        .join(previous_week, ["date", "hh", *LINE_DIRECTION], "left")
        .join(collected_hours, ["date", "hh"], "left")
        .select(
            *HOUR,
            *LINE_DIRECTION,
            "frota_ativa",
            previous_fleet.alias("previous_fleet"),
            difference.alias("difference"),
            safe_divide(difference, previous_fleet).alias("growth"),
        )
    )


def flag_fleet_shortfalls(
    positions: DataFrame, min_days: int = 4, max_ratio: float = 0.5
) -> DataFrame:
    """Return the hours when a line was absent or ran at most ``max_ratio`` of its baseline fleet.

    The baseline is the median over all collected hours with the same hour of day and day type, and
    requires at least ``min_days`` such hours. Hours when a line is absent count as zeros in the
    median without generating rows. Only lines with a positive median, meaning they are present at
    least half of the time, are then expanded to one row per collected hour.
    """
    slot_keys = ["hh", "tipo_dia"]
    hourly_fleet = filter_valid_dates(count_hourly_fleet(positions, "cod_linha"))
    hourly_fleet = materialize(
        hourly_fleet.withColumn("tipo_dia", clock.day_type(F.col("date")))
    )
    collected_hours = hourly_fleet.select("dt", *slot_keys).distinct()
    days_per_slot = collected_hours.groupBy(*slot_keys).agg(
        F.count("*").alias("n_days")
    )
    line_fleet = hourly_fleet.filter(F.col("cod_linha").isNotNull())
    baseline = (
        # The collected array is bounded at one element per day of history.
        line_fleet.groupBy("cod_linha", *slot_keys)
        .agg(F.sort_array(F.collect_list("frota_ativa"), asc=False).alias("fleets"))
        .join(days_per_slot.filter(F.col("n_days") >= min_days), slot_keys)
        .withColumn(
            "usual_fleet", _zero_padded_median(F.col("fleets"), F.col("n_days"))
        )
        .filter(F.col("usual_fleet") > 0)
    )
    return (
        baseline.join(collected_hours, slot_keys)
        .join(line_fleet, ["dt", "cod_linha", *slot_keys], "left")
        .fillna({"frota_ativa": 0})
        .filter(F.col("frota_ativa") <= max_ratio * F.col("usual_fleet"))
        .select(*HOUR, "cod_linha", "tipo_dia", "frota_ativa", "usual_fleet", "n_days")
    )


def _zero_padded_median(values_desc: Column, size: Column) -> Column:
    """Return the median of a descending array as if it were zero-padded to ``size`` elements."""
    middle_indices = [F.floor(index / 2).cast("int") for index in (size - 1, size)]
    return (
        sum(F.coalesce(F.get(values_desc, index), F.lit(0)) for index in middle_indices)
        / 2
    )
