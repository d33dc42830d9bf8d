"""Exact link counts and clusters from LSH buckets, without materializing candidate pairs as rows.

Items have an ``id`` and ``content``. Exact duplicates are collapsed into one *node*. Each node in a
shared bucket is assigned a *pivot* (the ``home`` column) from its buckets and compared with it:

* Nodes within half the threshold distance of their pivot form its *core*. By the triangle
  inequality they are all linked, so a dense cluster of near-duplicates costs one comparison per
  member.
* All other candidates are compared in *tiles*: pairs of bounded-size blocks for which one task
  computes a similarity matrix. Each pair belongs to one tile regardless of how many buckets it
  shares. A tile returns a link count and one spanning edge per node.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import iter_run_slices
from kerbline.llm.texts import iter_slices_by_size
from kerbline.scratch import IterationStore
from kerbline.shipping import ship_library
from kerbline.toolkit.graphs import component_roots
from kerbline.toolkit.joins import prepare_for_skew_join, materialize_lookup

BLOCK_NODES = 1_024

_BLOCK_BYTES = 2 << 20
_ROUNDING_TOLERANCE = 1e-9


class SimilarityMeasure(Protocol):
    """A similarity measure. Items are linked if their similarity is at least ``threshold``."""

    threshold: float

    @property
    def tight(self) -> float:
        """The similarity to a common pivot above which two items are guaranteed to be linked."""

    def between(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the exact pairwise similarity matrix of ``left`` and ``right``."""


def hash_content(text: Column) -> Column:
    """Return the SHA-256 digest of ``text``, truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def collapse_exact_duplicates(df: DataFrame) -> DataFrame:
    """Materialize a mapping from each ``id`` to its canonical ``node`` and number of ``copies``.

    ``df`` has columns ``id``, ``digest`` and ``size`` (in bytes). Null digests never match. Rows
    with a null id are dropped, and duplicate ids keep their minimum digest.
    """
    items = (
        df.dropna(subset="id")
        .groupBy("id")
        .agg(F.min("digest").alias("digest"), F.max("size").alias("size"))
    )
    duplicates = (
        items.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    node_mapping = items.join(
        prepare_for_skew_join(duplicates), "digest", "left"
    ).withColumns(
        {"node": F.coalesce("node", "id"), "copies": F.coalesce("copies", F.lit(1))}
    )
    return IterationStore(df.sparkSession, "copies").save(node_mapping)


def join_node_rows(df: DataFrame, items: DataFrame) -> DataFrame:
    """Join each canonical node in ``items`` to one row of ``df`` on ``id`` and ``digest``."""
    join_keys = ["id", "digest"]
    return df.join(items.filter("id = node").hint("merge"), join_keys).dropDuplicates(
        join_keys
    )


def cluster_by_similarity(
    items: DataFrame,
    postings: DataFrame,
    contents: DataFrame,
    measure: SimilarityMeasure,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each ``id`` with ``n_links`` and ``class_id``, its connected component's minimum id.

    ``items`` comes from ``collapse_exact_duplicates``, and ``contents`` has columns ``id``,
    ``digest`` and ``content``. ``postings`` maps each ``node`` to a bounded number of ``bucket``
    values, with ``resident`` true for primary buckets and false for those that are only probed.
    If a bucket is primary for any node, all of its nodes are checked against each other.
    """
    spark = items.sparkSession
    ship_library(spark)
    store = IterationStore(spark, "links")
    candidates = store.save(
        _assign_pivots(store.save(postings)).join(items.filter("id = node"), "node")
    )
    candidate_contents = contents.join(
        materialize_lookup(candidates.select("id")), "id", "left_semi"
    )
    candidates = store.save(join_node_rows(candidate_contents, candidates))
    node_blocks = store.save(
        _assign_blocks(store.save(_assign_groups(candidates, measure)), block_nodes)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, measure)

    tile_links = (
        _replicate_to_tiles(node_blocks)
        .join(candidates.select("node", "copies", "content").hint("merge"), "node")
        .groupBy("low", "high")
        .applyInArrow(compare_tile, "node long, links long, neighbour long")
    )
    core_links = node_blocks.filter("group.core").select(
        "node",
        (F.col("group_copies") - F.col("copies")).alias("links"),
        F.col("group.home").alias("neighbour"),
    )
    links = store.save(tile_links.unionByName(core_links))
    roots = component_roots(links.selectExpr("node AS src", "neighbour AS dst"))
    node_stats = (
        links.unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    return items.join(prepare_for_skew_join(node_stats), "node", "left").select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("class_id"),
    )


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Return each node's shared ``buckets`` and its pivot as ``home``.

    The pivot is the ``resident`` node with the lowest hash across those buckets. Ordering by hash
    keeps the number of distinct pivots in a large bucket small, however the ids are ordered.
    """
    pivot_order = F.when(F.col("resident"), F.xxhash64("node"))
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.min_by("node", pivot_order).alias("first"), F.count("*").alias("nodes"))
        .filter("nodes > 1 AND first IS NOT NULL")
    )
    return (
        postings.join(prepare_for_skew_join(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            F.min_by("first", F.xxhash64("first")).alias("home"),
            F.collect_list("bucket").alias("buckets"),
        )
    )


def _assign_groups(candidates: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Assign each candidate a ``group`` struct of its pivot and a core membership flag."""

    def is_near_pivot(
        pivot_ids: pa.Array,
        sizes: pa.Array,
        contents: pa.Array,
        pivot_contents: pa.Array,
    ) -> pa.Array:
        similarities = []
        for run in iter_run_slices(pivot_ids.to_numpy()):
            for chunk in iter_slices_by_size(sizes[run].to_numpy()):
                similarities.append(
                    measure.between(pivot_contents[run][:1], contents[run][chunk])[0]
                )
        return pa.array(
            np.concatenate(similarities) >= measure.tight + _ROUNDING_TOLERANCE
        )

    pivots = candidates.select(
        F.col("node").alias("home"), F.col("content").alias("home_content")
    )
    is_core = F.arrow_udf(is_near_pivot, "boolean")(
        "home", "size", "content", "home_content"
    )
    return candidates.join(pivots.hint("merge"), "home").select(
        "node",
        "copies",
        "size",
        "buckets",
        F.struct("home", is_core.alias("core")).alias("group"),
    )


def _assign_blocks(candidates: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition each group into ``blocks`` based on its node count and size in bytes."""
    n_blocks = F.greatest(F.count("*") / block_nodes, F.sum("size") / _BLOCK_BYTES)
    groups = candidates.groupBy("group").agg(
        F.ceil(n_blocks).alias("blocks"), F.sum("copies").alias("group_copies")
    )
    return candidates.join(prepare_for_skew_join(groups), "group").withColumn(
        "block", F.struct("group", F.pmod(F.xxhash64("node"), "blocks").alias("number"))
    )


def _replicate_to_tiles(node_blocks: DataFrame) -> DataFrame:
    """Replicate each node to the tiles pairing its block with groups it shares a bucket with."""
    postings = node_blocks.withColumn("bucket", F.explode("buckets"))
    bucket_groups = postings.select(
        "bucket", F.col("group").alias("met"), "blocks"
    ).distinct()
    other_block = F.struct(F.col("met").alias("group"), "number")
    return (
        postings.select("bucket", "node", "block")
        .join(prepare_for_skew_join(bucket_groups), "bucket")
        .filter("NOT (met.core AND met = block.group)")
        .select("node", "block", "met", "blocks")
        .distinct()
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            F.least("block", other_block).alias("low"),
            F.greatest("block", other_block).alias("high"),
            (F.col("block") <= other_block).alias("on_left"),
            (F.col("block") >= other_block).alias("on_right"),
        )
    )


def _compute_tile_links(tile: pa.Table, measure: SimilarityMeasure) -> pa.Table:
    """Return each linked node's link count and its component's minimum node within a tile."""
    tile = tile.select(["node", "copies", "content", "on_left", "on_right"]).sort_by(
        "node"
    )
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        pc.indices_nonzero(tile[side]).to_numpy() for side in ("on_left", "on_right")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    adjacency = left[:, None] != right
    if adjacency.any():
        content = tile["content"].combine_chunks()
        adjacency &= (
            measure.between(content.take(left), content.take(right))
            >= measure.threshold
        )
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        roots = _propagate_min_labels(adjacency, left, right, len(nodes))
    links = pa.table({"node": nodes, "links": link_counts, "neighbour": nodes[roots]})
    return links.filter(link_counts > 0)


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each connected component with its minimum row index, using pointer jumping."""
    labels = np.arange(n_nodes, dtype=np.int32)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        for targets, sources, matrix in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            neighbour_min = np.where(matrix, labels[sources], n_nodes).min(axis=1)
            np.minimum.at(labels, labels[targets], neighbour_min)
        labels = labels[labels]
    return labels
