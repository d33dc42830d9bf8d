"""Test the skew-safe utilities against brute-force results, using inputs that hit rare code paths."""

from __future__ import annotations

import itertools
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from kerbline.toolkit import graphs, grid, joins, sequences
from kerbline.toolkit.polylines import simplify_polylines
from kerbline.toolkit.quantiles import exact_median
from kerbline.toolkit.range_totals import totals_in_range
from kerbline.toolkit.sequences import BLOCK, max_aggregate, total
from kerbline.toolkit.sorted_arrays import with_neighbours
from tests.support import (
    brute_force_min_vertices,
    make_df,
    haversine_m,
    get_physical_plan,
    offset_coordinates,
    collect_sorted_rows,
)

SITES_SCHEMA = "site bigint, site_lat double, site_lon double"


def generate_random_points(count, max_offset_m, origin=(-20.0, -45.0), seed=1):
    rng = random.Random(seed)
    offsets = [
        [rng.uniform(-max_offset_m, max_offset_m) for _ in "xy"] for _ in range(count)
    ]
    return [tuple(offset_coordinates(*offset, *origin).values()) for offset in offsets]


@pytest.mark.parametrize("max_step", [600, 2 * BLOCK])
def test_sequences_are_not_split_at_block_boundaries(spark, max_step):
    rng = random.Random(max_step)
    steps = rng.choices([1, max_step, max_step + 1], [50, 300, 1], k=900)
    times = list(itertools.accumulate(steps, initial=-2 * BLOCK))
    rows = [(key, time, rng.random() < 0.997) for key in ("a", None) for time in times]
    expected_labels = []
    for (key, time, continues), prev_row in zip(rows, [None, *rows]):
        extends_sequence = (
            prev_row
            and prev_row[0] == key
            and time - prev_row[1] <= max_step
            and continues
        )
        expected_labels.append(
            (key, expected_labels[-1][1] if extends_sequence else time, time)
        )
    expected_sequences = [
        list(seq) for _, seq in itertools.groupby(expected_labels, lambda row: row[:2])
    ]

    events_df = make_df(spark, "key string, at bigint, continues boolean", rows)
    lagged_df = sequences.with_previous(events_df, ["key"], "at", max_step)
    aggregates = {"n": total(F.lit(1))}
    aggregated_df = sequences.aggregate_sequences(
        lagged_df, ["key"], "at", max_step, F.col("continues"), aggregates
    )
    labelled_df = sequences.with_sequence_start(
        lagged_df, ["key"], "at", F.col("continues")
    )

    assert max(seq[-1][2] - seq[0][2] for seq in expected_sequences) > 2 * BLOCK
    assert set(collect_sorted_rows(aggregated_df)) == {
        (*seq[-1], len(seq)) for seq in expected_sequences
    }
    assert set(collect_sorted_rows(labelled_df, "key", "start", "at")) == set(
        expected_labels
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_accumulate_across_blocks(spark, backwards):
    times = [
        -(2**63),
        -BLOCK - 1,
        -1,
        0,
        5,
        BLOCK - 1,
        BLOCK,
        9 * BLOCK,
        2**63 - 2,
        2**63 - 1,
    ]
    values = [None, 4, None, None, None, 1, 7, None, 2, None]
    sorted_rows = sorted(zip(times, values), reverse=backwards)
    expected = []
    for index, row in enumerate(sorted_rows):
        preceding = [value for _, value in sorted_rows[:index] if value is not None]
        expected.append(
            (*row, sum(preceding) if preceding else None, max(preceding, default=None))
        )

    df = make_df(spark, "at bigint, value bigint, key string", sorted_rows)
    aggregates = {"sum": total(F.col("value")), "max": max_aggregate(F.col("value"))}
    result_df = sequences.with_running_aggregates(
        df, ["key"], "at", aggregates, backwards
    )

    assert collect_sorted_rows(result_df, "at", "value", "sum", "max") == sorted(
        expected
    )


def test_radius_join_finds_all_pairs_at_pole_and_antimeridian(spark):
    polar_points = [(89.999, float(lon)) for lon in range(-180, 181, 40)]
    points = (
        generate_random_points(60, 600)
        + generate_random_points(60, 600, (0.0, 180.0))
        + polar_points
        + [(90.0, 0.0)]
    )
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = make_df(spark, "id bigint, lat double, lon double", rows)

    pairs_df = grid.join_within_radius(
        points_df, make_df(spark, SITES_SCHEMA, rows), 300
    )

    assert collect_sorted_rows(pairs_df, "id", "site") == [
        (a[0], b[0]) for a in rows for b in rows if haversine_m(a[1:], b[1:]) <= 300
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_df = joins.materialize_lookup(
        make_df(spark, "id bigint, name string", [(1, "x" * 200)])
    )

    assert join in get_physical_plan(spark.range(3).join(lookup_df, "id"))


def test_skew_join_splits_hot_key_when_joining_rows_to_their_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) key"
    )

    joined_df = skewed_df.join(
        joins.prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )

    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_finds_neighbours_at_every_position_in_sorted_array(spark):
    arrays = [None, *[list(range(0, 2 * length, 2)) for length in range(9)]]
    rows = [(array, value) for array in arrays for value in range(-1, 17)]

    neighbours_df = with_neighbours(
        make_df(spark, "array array<int>, value int", rows), "array", "value", 8
    )

    for array, value, prev_lower, lower, upper in neighbours_df.collect():
        assert prev_lower == (lower - 2 if lower else None)
        assert lower == max(
            (item for item in array or [] if item <= value), default=None
        )
        assert upper == min(
            (item for item in array or [] if item > value), default=None
        )


def test_exact_median_handles_ties_and_middle_values_in_different_bins(spark):
    rng = random.Random(1)
    groups = {
        "single": [3.5],
        "apart": [-7.0, 90.0],
        "tied": [0.0] * 50 + [1.0, 2.0],
        None: [rng.uniform(0, 5) for _ in range(200)],
        "odd": [rng.uniform(0, 5) for _ in range(201)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]

    medians_df = exact_median(
        make_df(spark, "key string, value double", rows), ["key"], "value", 1.0
    )

    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain_nodes),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]

    roots_df = graphs.component_roots(make_df(spark, "src bigint, dst bigint", edges))

    star_nodes = [*range(501, 600), 999]
    assert collect_sorted_rows(roots_df) == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in star_nodes
    ]


def test_totals_in_range_match_brute_force(spark):
    site_points = generate_random_points(700, 250)
    query_points = list(set(generate_random_points(300, 400, seed=2)))
    sites = [
        (*point, n % 3 or None, n % 170 or None) for n, point in enumerate(site_points)
    ]

    totals_df = totals_in_range(
        make_df(spark, "lat double, lon double", query_points),
        make_df(
            spark, "site_lat double, site_lon double, weight int, route int", sites
        ),
        "route",
        500,
    )

    sites_by_point = {
        point: [site for site in sites if haversine_m(point, site[:2]) <= 500]
        for point in query_points
    }
    assert collect_sorted_rows(totals_df) == [
        (
            *point,
            sum(site[2] or 0 for site in nearby_sites),
            len({site[3] for site in nearby_sites} - {None}),
        )
        for point, nearby_sites in sorted(sites_by_point.items())
    ]


def test_skew_join_splits_hot_key_before_aggregation_in_default_session(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for conf_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id, 0) AS key"
    )

    joined_df = skewed_df.join(
        joins.prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    totals_df.collect()

    assert "skew=true" in get_physical_plan(totals_df)


_STEPS_STRATEGY = st.lists(
    st.tuples(st.integers(-3, 6), st.integers(-2, 2)), min_size=1, max_size=14
)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(_STEPS_STRATEGY, min_size=1, max_size=4), st.sampled_from([-20.0, 89.9])
)
def test_simplify_polylines_matches_brute_force_min_vertex_count(walks, lat):
    polylines = [
        [
            tuple(offset_coordinates(*offset_m, lat).values())
            for offset_m in 47.3 * np.cumsum(steps, axis=0)
        ]
        for steps in walks
    ]
    offsets = np.cumsum([0, *map(len, polylines)])

    keep_mask = simplify_polylines(*np.concatenate(polylines).T, offsets, 100)

    vertex_counts = [mask.sum() for mask in np.split(keep_mask, offsets[1:-1])]
    assert vertex_counts == [
        brute_force_min_vertices(polyline, 100) for polyline in polylines
    ]
