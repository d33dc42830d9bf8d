"""Queries on the size and composition of the active fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import (
    fleet,
    forecasts,
    geocoding,
    indicators,
    line_profiles,
    sketches,
    summary,
)
from kerbline.plans import merges
from kerbline.queries.dataset import Dataset


def enrich_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add local time, weekday, day type and period of day to every position."""
    return summary.enrich_positions(Dataset(spark, data_dir).positions())


def kpi_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active buses per line, direction and hour."""
    return indicators.active_fleet(_hourly_summary(spark, data_dir))


def kpi_telemetry_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records per bus for each line, direction and hour."""
    return indicators.telemetry_intensity(_hourly_summary(spark, data_dir))


def kpi_operational_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed minutes of operation per line, direction and hour."""
    return indicators.operational_coverage(_hourly_summary(spark, data_dir))


def kpi_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each line's hourly KPIs by day type and period of day."""
    return indicators.period_profile(_hourly_summary(spark, data_dir))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buses for the network and per day, hour, line and line-day."""
    return fleet.compute_fleet_rollup(Dataset(spark, data_dir).positions())


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently active buses per line and day."""
    return fleet.peak_fleet(Dataset(spark, data_dir).positions())


def busiest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 lines by bus-hours per day type and period of day."""
    return fleet.rank_busiest_lines(Dataset(spark, data_dir).positions())


def accessible_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of wheelchair-accessible buses per line, direction and hour."""
    return fleet.compute_accessible_fleet_share(Dataset(spark, data_dir).positions())


def fleet_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's hourly fleet size with the same hour a week earlier."""
    return fleet.compare_fleet_week_over_week(Dataset(spark, data_dir).positions())


def fleet_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a line ran at most half of its baseline fleet."""
    return fleet.flag_fleet_shortfalls(Dataset(spark, data_dir).positions())


def neighbourhood_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buses and lines per neighbourhood and hour."""
    dataset = Dataset(spark, data_dir)
    return geocoding.neighbourhood_fleet(dataset.positions(), dataset.gazetteer())


def approx_weekly_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each line's rolling seven-day distinct bus and report counts from daily sketches."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.empty_lake()
    merges.store_fleet_sketches(lake, dataset.positions())
    return sketches.trailing_fleet(lake.fleet_sketches.read_or_empty())


def fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each line's hourly fleet forecast on the last week, training on earlier weeks."""
    return forecasts.fleet_forecast(Dataset(spark, data_dir).positions())


def line_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines by their time-of-day service profile."""
    return line_profiles.line_profile_clusters(Dataset(spark, data_dir).positions())


def _hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.hourly_summary(Dataset(spark, data_dir).positions())
