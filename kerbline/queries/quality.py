"""Data quality queries for the collector, the trackers and the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import (
    collection,
    comparison,
    documents,
    quality,
    sketches,
    trackers,
)
from kerbline.plans.timetable import check_timetable
from kerbline.queries.dataset import Dataset


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots with their hour, feed, size and arrival delay."""
    return documents.snapshot_catalog(Dataset(spark, data_dir).documents())


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collector's attempts, failures and slow responses per feed and hour."""
    return collection.compute_poll_health(Dataset(spark, data_dir).polls())


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a feed delivered no parseable snapshot."""
    return collection.find_collection_gaps(Dataset(spark, data_dir).documents())


def telemetry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, invalid timestamps, invalid coordinates and duplicates per line and day."""
    return quality.telemetry_quality(Dataset(spark, data_dir).positions())


def approx_report_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of report age at poll time, per line."""
    return sketches.report_age(Dataset(spark, data_dir).positions())


def faulty_tracker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buses by frozen reports, clock skew, jumps and missed polls against the fleet baseline."""
    return trackers.faulty_tracker_scores(Dataset(spark, data_dir).positions())


def stage_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input, output and dropped row counts for each load stage."""
    dataset = Dataset(spark, data_dir)
    timetable = dataset.timetable("stops", "calendar")
    return quality.stage_row_audit(dataset.documents(), dataset.positions(), timetable)


def timetable_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of missing and duplicate IDs, foreign key violations and unparseable times."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.empty_lake()
    check_timetable(lake, dataset.timetable("routes", "stops", "calendar"))
    return lake.timetable_findings.read()


def line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lines appear in telemetry, in the timetable or in both."""
    dataset = Dataset(spark, data_dir)
    return comparison.reconcile_lines(dataset.positions(), dataset.timetable("routes"))
