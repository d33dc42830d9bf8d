"""Tests for stored tables and the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from kerbline import scratch
from kerbline.errors import NoSharedFolderError
from kerbline.sources import tables
from kerbline.sources.tables import Table, AffectedPartitions
from tests.support import get_parquet_mtimes, make_df, collect_sorted_rows

SCHEMA = "part string, key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path / "table"), SCHEMA, ("part",))
    rows = [
        ("07", "a", 1),
        ("07", None, 1),
        ("08", "a", 1),
        ("", "a", 1),
        ("x/y:*", "a", 1),
    ]
    partitioned_table.replace(make_df(spark, SCHEMA, rows))
    return partitioned_table


def make_affected_partitions(spark, *partition_values):
    return AffectedPartitions(
        make_df(spark, "part string", [(value,) for value in partition_values]),
        ["part"],
    )


def test_read_partitions_lists_only_affected_directories(spark, table):
    df = table.read_partitions(make_affected_partitions(spark, "07", "09"))

    assert [file.split("/")[-2] for file in df.inputFiles()] == ["part=07"]


def test_read_partitions_falls_back_to_join_for_special_values_or_many_partitions(
    spark, table, monkeypatch
):
    special_partitions = make_affected_partitions(spark, "", "x/y:*")
    monkeypatch.setattr(tables, "MAX_NAMED_PARTITIONS", 1)
    over_limit_partitions = make_affected_partitions(spark, "08", "09")

    assert special_partitions.folders is None and over_limit_partitions.folders is None
    assert collect_sorted_rows(table.read_partitions(special_partitions), "part") == [
        ("",),
        ("x/y:*",),
    ]
    assert collect_sorted_rows(
        table.read_partitions(over_limit_partitions), "part"
    ) == [("08",)]


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, table, monkeypatch
):
    def corrupt_partition_and_fail(self, df):
        monkeypatch.undo()
        self.replace_partitions(make_df(spark, SCHEMA, [("07", "debris", 0)]))
        raise OSError("made-up outage")

    updates_df = make_df(spark, SCHEMA, [("07", None, 2), ("07", "b", 2)])
    monkeypatch.setattr(Table, "replace_partitions", corrupt_partition_and_fail)
    with pytest.raises(OSError):
        table.upsert(updates_df, ["part", "key"], make_affected_partitions(spark, "07"))

    table.upsert(updates_df, ["part", "key"], make_affected_partitions(spark, "07"))

    assert collect_sorted_rows(table.read().filter("part IN ('07', '08')")) == [
        ("07", None, 2),
        ("07", "a", 1),
        ("07", "b", 2),
        ("08", "a", 1),
    ]


@pytest.mark.parametrize("adaptive", [True, False])
def test_failed_replace_preserves_existing_table(spark, table, adaptive):
    session = spark.newSession()
    original_mtimes = get_parquet_mtimes(table.path)
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    failing_expr = "IF(id = 5, raise_error('made-up failure'), id) AS value"
    failing_df = session.range(9).selectExpr("'07' AS part", "'a' AS key", failing_expr)

    for partition_cols in (table.partition_by, ()):
        with pytest.raises(Exception, match="made-up failure"):
            Table(session, table.path, SCHEMA, partition_cols).replace(failing_df)

    assert original_mtimes and get_parquet_mtimes(table.path) == original_mtimes


def test_scratch_folders_are_under_shared_folder(spark):
    assert scratch.new_folder(spark, "test").startswith(scratch.shared_folder(spark))


def test_cluster_without_shared_folder_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(NoSharedFolderError):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
