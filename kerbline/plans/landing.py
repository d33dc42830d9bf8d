"""Ingestion and maintenance jobs for raw documents in the bronze layer."""

from __future__ import annotations

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.errors import ArchiveMismatchError
from kerbline.functions.paths import is_json_path
from kerbline.operators import collection, documents
from kerbline.plans.reporting import Report, observe_counts, log_counts
from kerbline.schemas import HOUR
from kerbline.scratch import materialize_with_metrics
from kerbline.sources.lake import Lake
from kerbline.sources.tables import AffectedPartitions

log = logging.getLogger(__name__)

QUARANTINED = ("invalid", "wrong_type", "misplaced")


class LandingResult(NamedTuple):
    """Row counts and affected partitions returned by :func:`land_polls`.

    ``hours`` covers all accepted polls, including those landed earlier, so that a run interrupted
    after landing still knows which partitions to refresh when it is retried.
    """

    counts: Report
    hours: AffectedPartitions


def land_polls(lake: Lake, polls: DataFrame) -> LandingResult:
    """Append successful poll responses to bronze, deduplicating redelivered polls."""
    outcomes = (collection.ACCEPTED, *collection.FAILURE_OUTCOMES)
    attempts, counts = materialize_with_metrics(
        collection.classify_polls(polls),
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in outcomes},
    )
    failures = {
        reason: counts[reason]
        for reason in collection.FAILURE_OUTCOMES
        if counts[reason]
    }
    if failures:
        log.warning(
            "%d polls failed and were not landed: %s", sum(failures.values()), failures
        )
    accepted = collection.polls_to_documents(attempts)
    affected_hours = AffectedPartitions(accepted, HOUR)
    n_landed = lake.bronze.add(accepted, affected_hours)
    return LandingResult(
        log_counts("land polls", **counts, landed=n_landed), affected_hours
    )


def quarantine_documents(lake: Lake) -> Report:
    """Record each bronze file's validation status and copy rejected files to the quarantine table."""
    raw = lake.bronze.read()
    statuses = documents.triage(raw).select("file_path", *HOUR, "status", "n_positions")
    statuses, observation = observe_counts(statuses, **documents.status_counts())
    lake.triage.replace(statuses)
    # Only the few rejected files are parsed a second time.
    is_rejected = F.col("status").isin(*QUARANTINED)
    candidates = raw.join(
        lake.triage.read().filter(is_rejected), "file_path", "left_semi"
    )
    rejected = documents.triage(candidates).filter(is_rejected)
    n_quarantined = lake.quarantine.replace(
        rejected.select("file_path", "status", "payload")
    )
    return log_counts("triage", **observation.get, quarantined=n_quarantined)


def compact_bronze(lake: Lake) -> Report:
    """Compact the documents in bronze's hourly partitions into the archive and verify the copies.

    Bronze is not modified, and documents that are already archived are skipped.
    """
    raw = lake.bronze.read().filter(is_json_path(F.col("file_path")))
    raw = documents.drop_unpartitioned(raw)
    n_archived = lake.archive.add(raw)
    n_mismatched = (
        _fingerprints(raw).subtract(_fingerprints(lake.archive.read())).count()
    )
    if n_mismatched:
        raise ArchiveMismatchError(
            f"{lake.archive.path} cannot restore {n_mismatched} documents"
        )
    return log_counts("compact bronze", archived=n_archived)


def restore_bronze(lake: Lake) -> Report:
    """Restore bronze from the archive, one file per document, or resume a partial restore."""
    counts = lake.bronze.unpack(lake.archive.read())
    if counts["refused"]:
        log.warning(
            "%d documents have unsafe or taken paths and stay archived",
            counts["refused"],
        )
    return log_counts("restore bronze", **counts)


def retire_bronze(lake: Lake, before: datetime.date) -> Report:
    """Move partitions older than ``before`` out of the directory that streams list every batch.

    Batch jobs still read them, and late-arriving files for those dates are still streamed. Only
    retire dates that all streams have processed, and never while a batch job is reading bronze.
    """
    return log_counts("retire bronze", days=lake.bronze.retire(before))


def _fingerprints(raw: DataFrame) -> DataFrame:
    return raw.select("file_path", "poll_id", "modified_at", F.sha2("payload", 256))
