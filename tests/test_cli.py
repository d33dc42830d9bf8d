"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import datetime

from kerbline import schemas
from kerbline.cli import main
from tests.support import make_df, make_position, collect_sorted_rows


def test_job_prints_counts_and_writes_to_network_directory(spark, tmp_path, capsys):
    gtfs_dir = tmp_path / "reference" / "gtfs"
    gtfs_dir.mkdir(parents=True)
    (gtfs_dir / "routes.txt").write_text("route_id\n1\n2\n")

    assert main(["routes", str(tmp_path), "--network", "coast"]) == 0
    assert json.loads(capsys.readouterr().out) == {"rows_written": 2}
    assert (tmp_path / "silver" / "coast_gtfs" / "rotas_gtfs").is_dir()


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["latest", str(tmp_path)]) == 1
    assert "no bronze folder" in caplog.text


def test_close_day_processes_only_requested_date(spark, lake, capsys):
    rows = [make_position(f"bus {day}", datetime(2025, 9, day, 7)) for day in (10, 11)]
    lake.positions.replace(make_df(spark, schemas.POSITIONS, rows))

    assert main(["close-day", lake.root, "2025-09-10"]) == 0
    assert json.loads(capsys.readouterr().out)["sketches"] == {"rows_written": 1}
    assert collect_sorted_rows(lake.vehicle_registry.read(), "prefixo") == [("bus 10",)]


def test_lists_queries_and_writes_query_output(spark, data_root, tmp_path, capsys):
    output_path = str(tmp_path / "catalog")

    assert main(["list"]) == 0
    assert "snapshot_catalog" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "snapshot_catalog",
                str(data_root / "sf0.001"),
                "--out",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0
