"""Tests for embedding near-duplicate detection, checked against an all-pairs reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kerbline.llm.embedding_dedup import (
    CrossPolytopeLSH,
    find_embedding_components,
    hadamard_transform,
)
from tests.llm import brute_force
from tests.llm.samples import table

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=-1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centre, *unrelated = rng.normal(size=(40, 48))
    vectors = (
        [centre] * 20
        + unrelated
        + [rotate_vectors(v, 0.9301, rng) for v in unrelated[:10]]
    )
    vectors += [rotate_vectors(v, 0.9299, rng) for v in unrelated[10:20]]
    vectors += [
        3 * rotate_vectors(centre, cosine, rng)
        for cosine in [0.999] * 40 + [0.975] * 30
    ]
    vectors += [
        np.array([math.cos(step / 3), math.sin(step / 3)]) for step in range(12)
    ]
    rows = [(vector.tolist(), 1) for vector in vectors]
    rows += [(centre.tolist(), label) for label in (2, 2, None, None)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows += [
        (vector, 1) for vector in [*invalid_vectors, *invalid_vectors, [1.0, 0.0, 0.0]]
    ]
    rows = [(i - 5, *row) for i, row in enumerate(rows)]
    embeddings = table(spark, [*rows, rows[0], (None, centre.tolist(), 1)], SCHEMA)

    result = find_embedding_components(
        embeddings, within="label", block_nodes=8
    ).collect()

    assert len(result) == len(rows)
    assert {row.vec_id: row[1:3] for row in result} == brute_force.cosine_clusters(rows)
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_extreme_magnitudes_without_labels(spark):
    rows = [(1, [1e200, 1e200], None), (2, [1e-200, 1e-200], 5)]
    result = find_embedding_components(table(spark, rows, SCHEMA))
    assert sorted(result.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_table(spark):
    assert (
        find_embedding_components(table(spark, [], SCHEMA), within="label").collect()
        == []
    )


@pytest.mark.parametrize(("n_vectors", "hashes"), [(1_000, 3), (10**7, 5)])
def test_recall_at_threshold_is_stable_across_dataset_sizes(n_vectors, hashes):
    rng = np.random.default_rng(2)
    lsh, n_tables = CrossPolytopeLSH().sized_for(n_vectors, 0.93, 64)
    left = rotate_vectors(rng.normal(size=(4_000, 64)), 1.0, rng)
    right = rotate_vectors(left, 0.93, rng)
    is_candidate = np.zeros(len(left), bool)
    for table_index in range(n_tables):
        left_buckets = lsh.buckets(left, table_index)
        right_buckets = lsh.buckets(right, table_index)
        is_candidate |= (
            (left_buckets == right_buckets[:, :1])
            | (right_buckets == left_buckets[:, :1])
        ).any(axis=1)
        assert len(set(left_buckets[:, 0])) > 0.99 * len(left)
    assert lsh.hashes == hashes
    assert is_candidate.mean() >= 0.997


def test_hadamard_transform_matches_sylvester_matrix():
    matrix = np.array([[1, 1], [1, -1]])
    expected = np.kron(matrix, np.kron(matrix, matrix)) / math.sqrt(8)
    assert hadamard_transform(np.eye(8)) == pytest.approx(expected)
