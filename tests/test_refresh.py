"""Tests for the batch jobs against an on-disk lake. The malformed documents are synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline import Lake, schemas
from kerbline.errors import (
    ArchiveMismatchError,
)
from kerbline.operators.collection import list_landed_polls
from kerbline.operators.summary import hourly_summary
from kerbline.plans import landing
from tests.support import (
    get_parquet_mtimes,
    make_df,
    make_position,
    make_snapshot_path,
    collect_sorted_rows,
)

TIME_0710 = datetime(2025, 9, 10, 7, 10)
TIME_0810 = datetime(2025, 9, 10, 8, 10)


def write_bronze_file(
    lake: Lake, path: str, payload: str, arrived_at: datetime = TIME_0710
) -> None:
    """Simulate a collector by writing a raw file to bronze with its mtime set to ``arrived_at``."""
    file = Path(lake.bronze.path, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(payload.encode())
    mtime = arrived_at.replace(tzinfo=timezone(timedelta(hours=-3))).timestamp()
    os.utime(file, (mtime, mtime))


def make_poll(
    poll_id: int,
    started_at: datetime,
    payload: str,
    status: int = 200,
    duration_s: int = 5,
):
    return (
        poll_id,
        "f1",
        started_at,
        started_at + timedelta(seconds=duration_s),
        status,
        payload,
    )


def test_land_polls_is_idempotent_and_reports_failures(spark, lake):
    started_at = datetime(2025, 9, 10, 7, 59, 58)
    first_batch = [
        make_poll(1, started_at, " null "),
        make_poll(2, started_at, "{}", 500),
        make_poll(3, started_at, "{"),
    ]
    counts = landing.land_polls(
        lake, make_df(spark, schemas.POLLS, first_batch * 2)
    ).counts
    mtimes_before = get_parquet_mtimes(lake.bronze.path)

    landing.land_polls(
        lake,
        make_df(
            spark, schemas.POLLS, [*first_batch, make_poll(4, started_at, " null ")]
        ),
    )

    assert counts == {
        "accepted": 1,
        "unanswered": 0,
        "http_error": 1,
        "not_json": 1,
        "landed": 1,
    }
    assert mtimes_before.items() < get_parquet_mtimes(lake.bronze.path).items()
    assert collect_sorted_rows(list_landed_polls(lake.bronze.read())) == [
        (poll_id, "f1", "2025-09-10", "07", "20250910_080003", " null ")
        for poll_id in (1, 4)
    ]


def test_invalid_files_are_quarantined_with_their_payload(lake):
    payloads = {"a.json": "{}", "dt=1/hh=2/b.json": "[]", "dt=1/hh=2/c.json": "{"}
    for path, payload in {**payloads, "dt=1/hh=2/d.json": "{}", "e.txt": "{"}.items():
        write_bronze_file(lake, path, payload)

    assert landing.quarantine_documents(lake)["quarantined"] == 3
    statuses = ("misplaced", "wrong_type", "invalid")
    assert collect_sorted_rows(lake.quarantine.read()) == list(
        zip(payloads, statuses, payloads.values())
    )


def test_compaction_is_idempotent_and_raises_on_modified_document(lake):
    payloads = {
        make_snapshot_path(TIME_0710, f"f{i}"): f"line\r\n{i}\né" for i in range(5)
    }
    for path, payload in payloads.items():
        write_bronze_file(lake, path, payload)

    assert [landing.compact_bronze(lake)["archived"] for _ in range(2)] == [5, 0]
    assert len(get_parquet_mtimes(lake.archive.path)) == 1
    assert (
        dict(collect_sorted_rows(lake.archive.read(), "file_path", "payload"))
        == payloads
    )
    assert all(Path(lake.bronze.path, path).exists() for path in payloads)

    write_bronze_file(lake, make_snapshot_path(TIME_0710, "f0"), "rewritten")
    with pytest.raises(ArchiveMismatchError):
        landing.compact_bronze(lake)


def test_restore_preserves_bytes_and_rejects_overwrites_and_path_traversal(spark, lake):
    documents = [
        ("dt=1/hh=2/é.json", TIME_0710, "a\r\né"),
        ("empty.json.gz", TIME_0710, ""),
    ]
    path_traversal_document = ("a/../../outside.json", TIME_0710, "{}")
    lake.archive.add(
        make_df(spark, schemas.DOCUMENTS, [*documents, path_traversal_document])
    )

    assert landing.restore_bronze(lake) == {"restored": 2, "refused": 1}
    assert not list(Path(lake.root).rglob("outside.json"))
    for path, _, payload in documents:
        assert Path(lake.bronze.path, path).read_bytes() == payload.encode()

    write_bronze_file(lake, "empty.json.gz", "changed since")
    assert landing.restore_bronze(lake) == {"restored": 1, "refused": 2}
    assert Path(lake.bronze.path, "empty.json.gz").read_text() == "changed since"


@pytest.fixture
def batches(spark):
    """Return an initial batch, a second batch sharing an hour partition, and a replay of the second."""
    old_batch = [
        make_position("1", TIME_0810),
        make_position("2", TIME_0810, cod_linha=None),
    ]
    stale_position = make_position(
        "1", TIME_0810, ts_posicao="2025-09-10T10:10:00Z", acessivel=False
    )
    new_batch = [stale_position, make_position("3", TIME_0710, cod_linha="L3")]
    old_batch, new_batch = (
        make_df(spark, schemas.POSITIONS, rows) for rows in (old_batch, new_batch)
    )
    return [(old_batch, 0), (new_batch, 1), (new_batch, 1)]
