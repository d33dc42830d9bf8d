"""Detect faulty vehicle trackers by comparing their health metrics with the fleet baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.geo import is_located, point_from_prefix
from kerbline.functions.measures import safe_divide
from kerbline.operators import movement
from kerbline.operators.summary import with_local_time
from kerbline.schemas import HOUR
from kerbline.scratch import IterationStore, materialize_with_metrics
from kerbline.toolkit.joins import prepare_for_skew_join
from kerbline.toolkit.layout import Partitioning
from kerbline.toolkit.sequences import (
    aggregate_sequences,
    total,
    with_previous,
    with_running_aggregates,
)

# Maps each fault that is measured as a share to its denominator column.
_FAULT_SHARE_DENOMINATORS = {
    "frozen": "n_polls",
    "silent": "n_due",
    "jump": "n_moves",
    "garbled": "n_reports",
}

# Feed timestamps have minute precision, so smaller differences between trackers are not significant.
_CLOCK_RESOLUTION_S = 30.0

_NORMAL_INTERQUARTILE_RANGE = 1.349
_SCORE_STEPS = 1_000


def tracker_health_metrics(
    positions: DataFrame, off_duty_s: int = 2 * clock.HOUR_S
) -> DataFrame:
    """Compute tracker health metrics for each bus.

    * ``frozen_share``: polls that only repeated a timestamp the bus had already reported that hour.
    * ``silent_share``: polls of its line that the bus missed between two reports on that line. Gaps
      longer than ``off_duty_s`` are treated as time out of service.
    * ``jump_share``: moves with an implausibly high speed.
    * ``garbled_share``: reports with an unparseable timestamp or invalid coordinates.
    * ``clock_offset_s``: seconds by which the tracker clock leads the feed clock, based on the
      freshest report of each hour so that frozen reports are not penalised twice.
    """
    poll_time_s = clock.to_epoch_seconds(
        clock.parse_poll_time(F.col("dt"), F.col("hh"), F.col("hr"))
    )
    is_garbled = F.isnull("ts_local") | ~is_located(point_from_prefix())
    partitioning = movement.measure_vehicle_partitioning(positions)
    reports = with_local_time(positions.filter(F.col("prefixo").isNotNull()))
    polls = IterationStore(positions.sparkSession, "polls").save(
        partitioning.gather(reports.withColumn("garbled", is_garbled))
        .groupBy("prefixo", *HOUR, "hr")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if("garbled").alias("n_garbled"),
            clock.to_epoch_seconds(F.max("ts_local")).alias("reported"),
            F.min("cod_linha").alias("cod_linha"),
        )
        .withColumn("polled", poll_time_s)
    )
    polls_by_vehicle = partitioning.gather(polls)
    hourly_metrics = polls_by_vehicle.groupBy("prefixo", *HOUR).agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("n_garbled").alias("n_garbled"),
        F.count("*").alias("n_polls"),
        (F.count("reported") - F.count_distinct("reported")).alias("n_frozen"),
        F.max(F.col("reported") - F.col("polled")).alias("offset_s"),
    )
    report_metrics = hourly_metrics.groupBy("prefixo").agg(
        *[F.sum(name).alias(name) for name in ("n_reports", "n_polls")],
        safe_divide(F.sum("n_frozen"), F.sum("n_polls")).alias("frozen_share"),
        safe_divide(F.sum("n_garbled"), F.sum("n_reports")).alias("garbled_share"),
        F.percentile_approx("offset_s", 0.5).alias("clock_offset_s"),
    )
    jump_metrics = (
        movement.vehicle_moves(movement.clean_fixes(positions, partitioning))
        .groupBy("prefixo")
        .agg(
            F.count("*").alias("n_moves"),
            safe_divide(F.count_if(~F.col("plausible")), F.count("*")).alias(
                "jump_share"
            ),
        )
    )
    n_missed = F.coalesce("n_missed", F.lit(0))
    return (
        report_metrics.join(jump_metrics, "prefixo", "left")
        .join(_count_missed_polls(polls, off_duty_s, partitioning), "prefixo", "left")
        .withColumn("n_due", F.col("n_polls") + n_missed)
        .withColumn("silent_share", n_missed / F.col("n_due"))
    )


def faulty_tracker_scores(
    positions: DataFrame, repair_threshold: float = 6.0
) -> DataFrame:
    """Rank all buses by tracker anomaly score, highest first.

    The baseline is the fleet's median and quartiles of each metric, which are robust to a minority
    of faulty trackers. ``score`` combines a bus's positive z-scores across all metrics, allowing
    for sampling noise when it has few reports. ``main_fault`` is the fault with the highest z-score.
    """
    metric_cols = [
        *[f"{fault}_share" for fault in _FAULT_SHARE_DENOMINATORS],
        "clock_offset_s",
    ]
    vehicle_metrics, quartiles = materialize_with_metrics(
        tracker_health_metrics(positions),
        **{
            f"{name}_{percent}": F.percentile_approx(name, percent / 100)
            for name in metric_cols
            for percent in (25, 50, 75)
        },
    )

    def estimate_baseline(metric: str) -> tuple[float, float]:
        q1, median, q3 = (
            quartiles[f"{metric}_{percent}"] or 0 for percent in (25, 50, 75)
        )
        return median, (q3 - q1) / _NORMAL_INTERQUARTILE_RANGE

    z_scores = {
        fault: _share_z_score(
            F.col(f"{fault}_share"),
            F.col(denominator),
            *estimate_baseline(f"{fault}_share"),
        )
        for fault, denominator in _FAULT_SHARE_DENOMINATORS.items()
    }
    median_offset, offset_stddev = estimate_baseline("clock_offset_s")
    clock_error = F.abs(F.col("clock_offset_s") - median_offset)
    z_scores["clock"] = clock_error / max(offset_stddev, _CLOCK_RESOLUTION_S)
    z_scores = {fault: F.greatest(z, F.lit(0.0)) for fault, z in z_scores.items()}

    top_fault = F.greatest(
        *[
            F.struct(z.alias("size"), F.lit(fault).alias("name"))
            for fault, z in z_scores.items()
        ]
    )
    score = F.sqrt(sum(z**2 for z in z_scores.values()))
    scored = vehicle_metrics.withColumns(
        {
            "steps": F.floor(score * _SCORE_STEPS),
            "main_fault": F.when(top_fault["size"] > 0, top_fault["name"]),
        }
    )
    rank_aggs = {"n_higher": total(F.col("count"))}
    ranks = with_running_aggregates(
        scored.groupBy("steps").count(), [], "steps", rank_aggs, backwards=True
    )
    return scored.join(ranks, "steps").select(
        (F.coalesce("n_higher", F.lit(0)) + 1).alias("rank"),
        "prefixo",
        (F.col("steps") / _SCORE_STEPS).alias("score"),
        (F.col("steps") >= repair_threshold * _SCORE_STEPS).alias("needs_repair"),
        "main_fault",
        "n_reports",
        *metric_cols,
    )


def _count_missed_polls(
    polls: DataFrame, off_duty_s: int, partitioning: Partitioning
) -> DataFrame:
    """Count, per bus, the polls that included its line but not the bus while it was on duty.

    Poll times have minute precision, so the polls of each line and hour are encoded as a bitmask.
    """

    def epoch_hour(time_col: str) -> Column:
        return F.floor(F.col(time_col) / clock.HOUR_S)

    def minute_bit(time_col: str) -> Column:
        minute = (F.pmod(time_col, F.lit(clock.HOUR_S)) / clock.MINUTE_S).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), minute)

    valid_polls = polls.select("prefixo", "cod_linha", "polled").dropna()
    line_hours = valid_polls.groupBy(
        "cod_linha", epoch_hour("polled").alias("hour")
    ).agg(F.bit_or(minute_bit("polled")).alias("minutes"))
    lagged = with_previous(
        partitioning.gather(valid_polls),
        ["prefixo"],
        "polled",
        off_duty_s,
        ["cod_linha"],
    )
    same_line = F.expr("cod_linha = prev_cod_linha")
    aggs = {"n_answered": total(F.lit(1))}
    sessions = aggregate_sequences(
        lagged, ["prefixo"], "polled", off_duty_s, same_line, aggs, ["cod_linha"]
    )
    is_first, is_last = (
        F.col("hour") == epoch_hour(time_col) for time_col in ("start", "end")
    )
    start_mask = F.when(is_first, -minute_bit("start")).otherwise(-1)
    end_mask = F.when(is_last, 2 * minute_bit("end") - 1).otherwise(-1)
    n_expected = F.bit_count(
        F.col("minutes").bitwiseAND(start_mask).bitwiseAND(end_mask)
    )
    return (
        sessions.withColumn(
            "hour", F.explode(F.sequence(epoch_hour("start"), epoch_hour("end")))
        )
        .join(prepare_for_skew_join(line_hours).hint("merge"), ["cod_linha", "hour"])
        .groupBy("prefixo")
        .agg(
            (F.sum(n_expected) - F.sum(F.when(is_first, F.col("n_answered")))).alias(
                "n_missed"
            )
        )
    )


def _share_z_score(
    share: Column, sample_size: Column, median: float, stddev: float
) -> Column:
    """Compute a share's z-score using the sum of the fleet variance and the sampling variance."""
    sampling_variance = (median * (1 - median) + 1 / sample_size) / sample_size
    return (share - median) / F.sqrt(stddev**2 + sampling_variance)
