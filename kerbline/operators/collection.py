"""Classify collector polls, convert accepted ones to documents and measure feed reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import clock
from kerbline.functions.json_text import is_json_value
from kerbline.functions.measures import safe_divide
from kerbline.functions.paths import build_snapshot_path
from kerbline.operators.documents import snapshot_catalog, parse_valid_snapshots
from kerbline.scratch import materialize
from kerbline.toolkit.sequences import max_aggregate, with_running_aggregates

POLL_INTERVAL_S = 120
POLL_SERVICE_LEVEL_S = 60

ACCEPTED = "accepted"
FAILURE_OUTCOMES = ("unanswered", "http_error", "not_json")


def classify_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate by ``poll_id`` and add ``outcome``: ``ACCEPTED`` or one of ``FAILURE_OUTCOMES``."""
    outcome = (
        F.when(F.isnull("finished_at") | F.isnull("http_status"), "unanswered")
        .when(F.col("http_status") >= 400, "http_error")
        .when(is_json_value(F.col("payload")), ACCEPTED)
        .otherwise("not_json")
    )
    # Classify before the shuffle so the payload column can be pruned if the caller does not use it.
    return polls.withColumn("outcome", outcome).dropDuplicates(["poll_id"])


def polls_to_documents(classified_polls: DataFrame) -> DataFrame:
    """Convert accepted polls to documents, partitioned by the hour in which each poll started.

    The file name uses the response timestamp, which can fall in the next hour.
    """
    stamp = clock.collection_stamp(F.col("finished_at"))
    return (
        classified_polls.filter(F.col("outcome") == ACCEPTED)
        .withColumns(clock.derive_partition_keys(F.col("started_at")))
        .select(
            build_snapshot_path(F.col("dt"), F.col("hh"), stamp, F.col("feed")).alias(
                "file_path"
            ),
            F.col("finished_at").alias("modified_at"),
            "payload",
            "poll_id",
            "feed",
            *schemas.HOUR,
        )
    )


def list_landed_polls(documents: DataFrame) -> DataFrame:
    """List the bronze documents that were landed from polls."""
    stamp = clock.collection_stamp(F.col("modified_at"))
    return documents.filter(F.col("poll_id").isNotNull()).select(
        "poll_id", "feed", *schemas.HOUR, stamp.alias("stamp"), "payload"
    )


def compute_poll_health(
    polls: DataFrame, service_level_s: int = POLL_SERVICE_LEVEL_S
) -> DataFrame:
    """Count attempts, failures and slow responses per feed and hour."""
    duration = clock.seconds_between(F.col("started_at"), F.col("finished_at"))
    return (
        classify_polls(polls)
        .withColumns(
            {**clock.derive_partition_keys(F.col("started_at")), "duration": duration}
        )
        .groupBy("feed", *schemas.HOUR)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(F.col("outcome") == ACCEPTED).alias("n_landed"),
            F.count_if(F.col("outcome") != ACCEPTED).alias("n_failed"),
            F.count_if(F.isnull("finished_at")).alias("n_unanswered"),
            F.count_if(F.col("duration") > service_level_s).alias("n_slow"),
            safe_divide(F.sum("duration"), F.count("duration")).alias(
                "mean_duration_s"
            ),
            F.max("duration").cast("double").alias("max_duration_s"),
        )
    )


def find_collection_gaps(
    documents: DataFrame, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Find gaps of at least 1.5 poll intervals between a feed's consecutive valid snapshots.

    Timestamps come from the file name, so a late-arriving snapshot still fills its gap.
    """
    collection_times = materialize(
        snapshot_catalog(parse_valid_snapshots(documents))
        .filter(F.col("feed").isNotNull())
        .select("feed", clock.to_epoch_seconds(F.col("collected_at")).alias("second"))
        .distinct()
    )
    gap = F.col("second") - F.col("previous")
    return (
        with_running_aggregates(
            collection_times,
            ["feed"],
            "second",
            {"previous": max_aggregate(F.col("second"))},
        )
        .filter(gap >= 1.5 * interval_s)
        .select(
            "feed",
            clock.from_epoch_seconds(F.col("previous")).alias("gap_start"),
            clock.from_epoch_seconds(F.col("second")).alias("gap_end"),
            gap.alias("gap_s"),
            (F.floor(gap / interval_s + 0.5) - 1).alias("missed_polls"),
        )
    )
