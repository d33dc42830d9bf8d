"""Row count metrics that are collected during a job's write, logged and returned to the caller."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("kerbline.jobs")

Report = dict[str, int]


def observe_counts(
    rows: DataFrame, /, **counts: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` that collects counts on the first action, with no extra scan."""
    observation = Observation()
    return (
        rows.observe(observation, *[c.alias(name) for name, c in counts.items()]),
        observation,
    )


def log_counts(job: str, **counts: int) -> Report:
    """Log a job's counts and return them."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return counts
