"""Iterative graph algorithms using joins and aggregations. Edges run from ``src`` to ``dst``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.scratch import IterationStore, materialize_with_metrics
from kerbline.toolkit.joins import prepare_for_skew_join


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes are omitted. Alternates large-star and small-star steps until each
    component converges to a star centred on its root (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Long paths shrink geometrically, and the edge count never
    increases.
    """
    store = IterationStore(edges.sparkSession, "components")
    oriented_edges = edges.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    )
    links = store.save(oriented_edges.filter("node != root").distinct())
    changed = True
    while changed:
        links, changed = store.save_counting(_small_star(_large_star(links)), "moved")
    return links.drop("moved")


def propagate_min_labels(
    seeds: DataFrame, propagate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate labels from ``seeds`` until each reachable ``node`` has its minimum ``label``.

    ``propagate_fn`` takes the nodes updated in the previous iteration and returns candidate labels
    for other nodes. A candidate must never be smaller than the label it was derived from.
    """
    store = IterationStore(seeds.sparkSession, "labels")
    state, n_updated = store.save_counting(
        seeds.withColumn("improved", F.lit(True)), "improved"
    )
    min_label = F.min("label")
    previous_label = F.min(F.when(F.col("known"), F.col("label")))
    while n_updated:
        candidates = propagate_fn(state.filter("improved").drop("improved"))
        merged = (
            state.select("node", "label", F.lit(True).alias("known"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                min_label.alias("label"),
                (~min_label.eqNullSafe(previous_label)).alias("improved"),
            )
        )
        state, n_updated = store.save_counting(merged, "improved")
    return state.drop("improved")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``out_weight`` and weighted PageRank ``score`` of each distinct ``node``.

    Initial scores are uniform. Each node distributes its score over its outgoing edges in
    proportion to ``weight``, while dangling nodes distribute theirs uniformly over all nodes.
    ``edges`` is read in every iteration, so it should be materialized.
    """
    out_weights = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    is_dangling = F.col("out_weight") == 0
    nodes, node_counts = materialize_with_metrics(
        nodes.join(out_weights, "node", "left").fillna({"out_weight": 0}),
        nodes=F.count("*"),
        dead_ends=F.count_if(is_dangling),
    )
    uniform_score = 1 / max(node_counts["nodes"], 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    dangling_mass = node_counts["dead_ends"] * uniform_score
    for _ in range(iterations):
        contributions = scores.join(edges, F.col("node") == F.col("src")).select(
            F.col("dst").alias("node"),
            F.expr("score * weight / out_weight").alias("score"),
        )
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        scores, metrics = materialize_with_metrics(
            contributions.unionByName(
                nodes.withColumn("score", F.lit(0.0)), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                F.max("out_weight").alias("out_weight"),
                (base_score + damping * F.sum("score")).alias("score"),
            ),
            stranded=F.sum(F.when(is_dangling, F.col("score"))),
        )
        dangling_mass = metrics["stranded"] or 0.0
    return scores


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to the smallest neighbour of its current target."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("onward")
    )
    return (
        links.join(prepare_for_skew_join(min_neighbours), "root", "left")
        .groupBy("node", F.coalesce("onward", "root").alias("root"))
        .agg((F.count("onward") > 0).alias("moved"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    needs_relink = F.col("root") != F.col("smallest")
    source_node = F.when(needs_relink, F.col("root")).otherwise(F.col("node"))
    return (
        links.join(prepare_for_skew_join(min_neighbours), "node")
        .groupBy(source_node.alias("node"), F.col("smallest").alias("root"))
        .agg(F.bool_or(needs_relink | F.col("moved")).alias("moved"))
    )
