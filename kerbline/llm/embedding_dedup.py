"""Near-duplicate detection for embeddings using cross-polytope LSH.

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms,
then hashed to its nearest signed axis. Multi-probe lookup also checks the next closest buckets
(Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). Candidates that share a
bucket are verified with exact cosine similarity, so there are no false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import mix64, to_list_array
from kerbline.llm.linking import (
    BLOCK_NODES,
    hash_content,
    collapse_exact_duplicates,
    cluster_by_similarity,
    join_node_rows,
)
from kerbline.llm.texts import iter_slices_by_size

_TARGET_RANDOM_COLLISIONS = 0.25
_MIN_DIMENSIONS = 64
_ROTATION_ROUNDS = 3
_CALIBRATION_PAIRS = 2_000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns whose length is a power of two."""
    size, stride = len(columns), 1
    while stride < size:
        upper, lower = columns.reshape(size // (2 * stride), 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
        stride *= 2
    return columns.reshape(size, -1) / math.sqrt(size)


def normalize_and_pad(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors and return them as matrix rows zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Rescale first, as squaring very large or very small components would overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class CosineSimilarity:
    """Double-precision cosine similarity between ``vector`` fields with the same ``scope``."""

    threshold: float

    @property
    def tight(self) -> float:
        """The cosine of half the threshold angle."""
        return math.sqrt((1 + self.threshold) / 2)

    def between(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the pairwise similarity matrix, with ``-inf`` where the scopes differ."""
        combined = pa.concat_arrays([left, right])
        n_left = len(left)
        vectors = combined.field("vector")
        normalized = normalize_and_pad(
            vectors, pc.max(pc.list_value_length(vectors)).as_py()
        )
        scopes = combined.field("scope").dictionary_encode().indices.to_numpy()
        same_scope = scopes[:n_left, None] == scopes[n_left:]
        return np.where(
            same_scope, normalized[:n_left] @ normalized[n_left:].T, -np.inf
        )


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``hashes`` rotations and ``probes`` probed buckets per hash table.

    The number of tables is chosen to achieve ``recall`` for pairs at the similarity threshold.
    """

    hashes: int = 3
    probes: int = 8
    recall: float = 0.999
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's probe keys for one table, starting with its primary bucket."""
        rng = np.random.default_rng([self.seed, table])
        sign_flips = rng.choice(
            np.float32([-1, 1]), (self.hashes, _ROTATION_ROUNDS, vectors.shape[1], 1)
        )
        keys = mix64(np.full((len(vectors), 1), table + 1, np.uint64))
        costs = np.zeros(keys.shape, np.float32)
        for rotation in sign_flips:
            columns = np.ascontiguousarray(vectors.T, np.float32)
            for signs in rotation:
                columns = hadamard_transform(columns * signs)
            vertices, gaps = self._nearest_vertices(columns.T)
            keys = (keys[:, :, None] + vertices[:, None, :]).reshape(len(vectors), -1)
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(vectors), -1)
            top_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = mix64(np.take_along_axis(keys, top_probes, axis=1))
            costs = np.take_along_axis(costs, top_probes, axis=1)
        return keys.view(np.int64)

    def tables_for(self, threshold: float, n_dims: int) -> int:
        """Estimate the table count from single-table recall on random pairs at the threshold."""
        base, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, _CALIBRATION_PAIRS, n_dims)
        )
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        left_keys = self.buckets(base, 0)
        right_keys = self.buckets(
            threshold * base + math.sqrt(1 - threshold**2) * orthogonal, 0
        )
        hits = (
            ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1]))
            .any(axis=1)
            .sum()
        )
        if not hits:
            raise ValueError(
                f"{self.hashes} hashes are too many for a threshold of {threshold}"
            )
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-hits / (_CALIBRATION_PAIRS + 1))
        )

    def sized_for(
        self, n_vectors: int, threshold: float, n_dims: int
    ) -> tuple[CrossPolytopeLSH, int]:
        """Return an LSH configuration and table count tuned for ``n_vectors``.

        Hashes are added until random collisions are rare. This keeps recall constant and the cost
        of false-positive candidates linear in the number of vectors.
        """
        n_tables = self.tables_for(threshold, n_dims)
        if (
            n_vectors * 2 * self.probes * n_tables
            <= _TARGET_RANDOM_COLLISIONS * (2 * n_dims) ** self.hashes
        ):
            return self, n_tables
        return replace(self, hashes=self.hashes + 1).sized_for(
            n_vectors, threshold, n_dims
        )

    def _nearest_vertices(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest signed axes and their squared magnitude gaps to the nearest."""
        axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
        values = np.take_along_axis(rotated, axes, axis=1)
        gaps = np.square(np.abs(values[:, :1]) - np.abs(values))
        return (2 * axes + (values < 0)).astype(np.uint64), gaps


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors it matches),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (true for that id).
    Vectors are compared only if they have the same dimension and, when ``within`` is set, the same
    non-null value in that column.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element.
    Rows with a null id are dropped, and rows with the same id are deduplicated to one vector.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col("embedding").cast("array<double>")
    group_key = F.col(within).cast("string") if within else F.lit("")
    scope = F.concat(F.size(vector).cast("string"), F.lit(":"), group_key)
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    contents = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, hash_content(F.concat(scope, vector.cast("string")))).alias(
            "digest"
        ),
        F.struct(scope.alias("scope"), vector.alias("vector")).alias("content"),
    )
    items = collapse_exact_duplicates(
        contents.withColumn("size", 8 * F.size("content.vector"))
    )
    n_vectors, max_bytes = items.agg(F.count("digest"), F.max("size")).first()
    n_dims = max(1 << ((max_bytes or 0) // 8 - 1).bit_length(), _MIN_DIMENSIONS)
    lsh, n_tables = lsh.sized_for(n_vectors, threshold, n_dims)

    def compute_probe_keys(vectors: pa.Array) -> pa.Array:
        keys = []
        for chunk in iter_slices_by_size(np.full(len(vectors), 8 * n_dims)):
            normalized = normalize_and_pad(vectors[chunk], n_dims)
            keys.append(
                np.hstack([lsh.buckets(normalized, table) for table in range(n_tables)])
            )
        return to_list_array(
            np.vstack(keys).ravel(), np.full(len(vectors), n_tables * lsh.probes)
        )

    keys = F.arrow_udf(compute_probe_keys, "array<long>")("content.vector")
    postings = (
        join_node_rows(contents, items)
        .select("node", "content.scope", F.posexplode_outer(keys).alias("probe", "key"))
        .select(
            "node",
            F.xxhash64("scope", "key").alias("bucket"),
            (F.col("probe") % lsh.probes == 0).alias("resident"),
        )
    )
    return cluster_by_similarity(
        items, postings, contents, CosineSimilarity(threshold), block_nodes
    ).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )
