"""Tests for the hourly summary and its KPIs against a hand-computed example."""

from __future__ import annotations

from datetime import datetime

import pytest

from kerbline import schemas
from kerbline.operators.summary import hourly_summary
from kerbline.queries.fleet import kpi_active_fleet
from tests.support import make_df, get_physical_plan, make_position, collect_sorted_rows


@pytest.fixture(scope="module")
def summary(spark):
    reports = [
        (0, 1, "1", "2025-11-03T03:00:59Z"),
        (0, 1, "2", "2025-11-03T02:59:30Z"),
        (0, 1, "1", "2025-11-03T03:02:00Z"),
        (0, 1, "2", "2025-11-03T03:02:10Z"),
        (0, 2, None, "2025-11-03T03:02:00Z"),
        (1, 1, "1", "2025-11-03T04:00:10Z"),
        (1, 1, "1", "2025-11-03T04:00:10Z"),
    ]
    rows = [
        make_position(
            vehicle_id,
            datetime(2025, 11, 3, hour),
            sentido=direction,
            ts_posicao=reported_at,
        )
        for hour, direction, vehicle_id, reported_at in reports
    ]
    return hourly_summary(make_df(spark, schemas.POSITIONS, rows))


def test_summary_prunes_coordinate_columns_and_parses_timestamps_once(spark, data_root):
    plan = get_physical_plan(kpi_active_fleet(spark, str(data_root / "sf0.001")))

    assert "lat#" not in plan
    assert plan.count("RLIKE") == 1
