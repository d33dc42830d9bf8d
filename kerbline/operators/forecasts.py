"""Fleet and travel time forecasts, backtested on the last week against a mean baseline.

Both models are tables of grouped averages. Each group's estimate is shrunk toward a broader prior,
which dominates for sparse or unseen groups. Fitting uses only aggregations and prediction uses
joins, so the model does not need to fit on a single machine.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.geo import haversine_m, point_from_prefix
from kerbline.functions.measures import safe_divide
from kerbline.operators.adherence import LINE_STOP
from kerbline.operators.dimensions import get_stop_points
from kerbline.operators.fleet import count_hourly_fleet, filter_valid_dates
from kerbline.operators.movement import same_as_previous
from kerbline.schemas import HOUR, LINE_DIRECTION
from kerbline.scratch import materialize_with_metrics
from kerbline.toolkit.joins import join_lookup, materialize_lookup
from kerbline.toolkit.sequences import with_previous

log = logging.getLogger(__name__)

TEST_DAYS = 7
MAX_HOP_S = 1_800

# Weight of the prior, as an equivalent number of observations.
_PRIOR_WEIGHT = 1.0

_DISTANCE_BAND_M = 100
_MEDIAN_ACCURACY = 1_000


def predict_fleet(history: DataFrame, line_hours: DataFrame) -> DataFrame:
    """Add ``baseline_fleet`` and ``predicted_fleet`` to ``line_hours``, fitted on ``history`` only.

    Both inputs have ``date``, ``hh``, line and direction; ``history`` also has ``frota_ativa``. The
    prior is the line's level times the network-wide seasonal factor for the day type and hour.
    Predictions are rounded because actual vehicle counts are always integers.
    """
    slot_keys = ["tipo_dia", "hh"]
    history, line_hours = (
        df.withColumn("tipo_dia", clock.day_type(F.col("date")))
        for df in (history, line_hours)
    )
    global_mean = history.agg(F.avg("frota_ativa")).first()[0] or 0.0
    line_means = history.groupBy("cod_linha").agg(
        F.avg("frota_ativa").alias("line_mean")
    )
    seasonal_factors = (
        history.join(line_means, "cod_linha")
        .groupBy(*slot_keys)
        .agg(safe_divide(F.sum("frota_ativa"), F.sum("line_mean")).alias("shape"))
    )
    # Adjust for seasonality: the raw mean overstates the level of a rush-hour-only line.
    line_levels = (
        history.join(seasonal_factors, slot_keys)
        .groupBy("cod_linha")
        .agg(
            F.avg("frota_ativa").alias("line_mean"),
            safe_divide(F.sum("frota_ativa"), F.sum("shape")).alias("level"),
        )
    )
    group_stats = history.groupBy("cod_linha", *slot_keys).agg(
        F.avg("frota_ativa").alias("own"), F.count("*").alias("n_own")
    )
    prior = F.coalesce("level", F.lit(global_mean)) * F.coalesce("shape", F.lit(1.0))
    return (
        line_hours.join(line_levels, "cod_linha", "left")
        .join(seasonal_factors, slot_keys, "left")
        .join(group_stats, ["cod_linha", *slot_keys], "left")
        .select(
            *line_hours.drop("tipo_dia").columns,
            F.coalesce("line_mean", F.lit(global_mean)).alias("baseline_fleet"),
            # Round off floating-point error first so ties do not depend on summation order.
            F.rint(F.round(_shrink_to_prior(prior), 6)).alias("predicted_fleet"),
        )
    )


def fleet_forecast(positions: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast each line's hourly fleet for the last ``test_days``, training on earlier days."""
    valid_positions = positions.dropna(subset=list(LINE_DIRECTION))
    train, test = _split_train_test(
        filter_valid_dates(count_hourly_fleet(valid_positions, *LINE_DIRECTION)),
        test_days,
    )
    forecast = predict_fleet(train, test).select(
        *HOUR, *LINE_DIRECTION, "frota_ativa", "baseline_fleet", "predicted_fleet"
    )
    return _log_forecast_errors(
        forecast, "frota_ativa", "predicted_fleet", "baseline_fleet"
    )


def build_stop_hops(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Pair each vehicle's consecutive visits to different stops on the same line and direction.

    ``actual_s`` is the time between the arrivals, ``date`` is the date of the second arrival, and
    ``distance_m`` is the great-circle distance between the stops.
    """
    timed_visits = visits.withColumn(
        "second", clock.to_epoch_seconds(F.col("arrival_local"))
    )
    hops = (
        with_previous(timed_visits, ["prefixo"], "second", MAX_HOP_S, LINE_STOP)
        .filter(same_as_previous(*LINE_DIRECTION) & ~same_as_previous("stop_id"))
        .select(
            "prefixo",
            clock.from_epoch_seconds(F.col("prev_second")).alias("start_local"),
            *LINE_DIRECTION,
            F.col("prev_stop_id").alias("from_stop_id"),
            F.col("stop_id").alias("to_stop_id"),
            (F.col("second") - F.col("prev_second")).alias("actual_s"),
            F.col("arrival_local").cast("date").alias("date"),
        )
    )
    points = get_stop_points(stops)
    from_stops, to_stops = (
        points.toDF(*[prefix + name for name in points.columns])
        for prefix in ("from_", "to_")
    )
    hops_with_coords = join_lookup(
        join_lookup(hops, from_stops, "from_stop_id"), to_stops, "to_stop_id"
    )
    return hops_with_coords.select(
        *hops.columns,
        haversine_m(point_from_prefix("from_"), point_from_prefix("to_")).alias(
            "distance_m"
        ),
    )


def predict_travel_time(history: DataFrame, hops: DataFrame) -> DataFrame:
    """Add ``baseline_s`` and ``predicted_s`` to ``hops``, fitted on ``history`` only.

    Travel times are first divided by the seasonal factor for their day type and hour. Each stop
    pair's median is then shrunk toward the median of all hops in the same distance band.
    """
    slot_keys = ["tipo_dia", "hour"]
    stop_pair_keys = ["from_stop_id", "to_stop_id"]
    features = {
        "tipo_dia": clock.day_type(F.col("start_local")),
        "hour": F.hour("start_local"),
        "band": F.floor(F.col("distance_m") / _DISTANCE_BAND_M),
    }
    history = history.withColumns(features)
    global_mean = history.agg(F.avg("actual_s")).first()[0] or 0.0
    # Safe to broadcast: there are 72 time slots, and the Earth's size bounds the number of bands.
    band_means = F.broadcast(
        history.groupBy("band").agg(F.avg("actual_s").alias("band_mean"))
    )
    seasonal_factors = materialize_lookup(
        history.join(band_means, "band")
        .groupBy(*slot_keys)
        .agg(safe_divide(F.sum("actual_s"), F.sum("band_mean")).alias("slowness"))
    )
    history_with_factors = history.join(seasonal_factors, slot_keys)
    median = F.percentile_approx(
        F.col("actual_s") / F.col("slowness"), 0.5, _MEDIAN_ACCURACY
    )
    band_medians = F.broadcast(
        history_with_factors.groupBy("band").agg(median.alias("band_median"))
    )
    group_stats = history_with_factors.groupBy(*stop_pair_keys).agg(
        median.alias("own"), F.count("*").alias("n_own")
    )
    deseasonalized_s = _shrink_to_prior(F.coalesce("band_median", F.lit(global_mean)))
    return (
        join_lookup(hops, group_stats, *stop_pair_keys)
        .withColumns(features)
        .join(seasonal_factors, slot_keys, "left")
        .join(band_medians, "band", "left")
        .select(
            *hops.columns,
            F.lit(global_mean).alias("baseline_s"),
            (deseasonalized_s * F.coalesce("slowness", F.lit(1.0))).alias(
                "predicted_s"
            ),
        )
    )


def travel_time_forecast(
    visits: DataFrame, stops: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast hop travel times for the last ``test_days``, training on earlier days."""
    train, test = _split_train_test(build_stop_hops(visits, stops), test_days)
    forecast = predict_travel_time(train, test).drop("date", "distance_m")
    return _log_forecast_errors(forecast, "actual_s", "predicted_s", "baseline_s")


def _shrink_to_prior(prior: Column) -> Column:
    """Shrink the group estimate ``own`` toward ``prior``, weighted by its sample size ``n_own``."""
    weight = F.col("n_own") / (F.col("n_own") + _PRIOR_WEIGHT)
    return F.coalesce(weight * F.col("own") + (1 - weight) * prior, prior)


def _split_train_test(df: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """Split by ``date`` into training and test sets, holding out the last ``test_days``."""
    df, metrics = materialize_with_metrics(df, last_day=F.max(F.unix_date("date")))
    is_test = F.unix_date("date") > (metrics["last_day"] or 0) - test_days
    return df.filter(~is_test), df.filter(is_test)


def _log_forecast_errors(
    forecast: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    forecast, metrics = materialize_with_metrics(
        forecast,
        rows=F.count("*"),
        model=F.avg(F.abs(F.col(prediction_col) - F.col(actual_col))),
        baseline=F.avg(F.abs(F.col(baseline_col) - F.col(actual_col))),
    )
    log.info(
        "mean absolute error of %s over %d test rows: model %s, baseline %s",
        prediction_col,
        metrics["rows"],
        metrics["model"],
        metrics["baseline"],
    )
    return forecast
