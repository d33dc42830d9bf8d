"""Clustering of lines by how their service is distributed over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import day_period
from kerbline.schemas import HOUR
from kerbline.scratch import materialize_with_metrics

SHARE_COLUMNS = {
    "share_madrugada": "Madrugada",
    "share_manha": "Manhã",
    "share_tarde": "Tarde",
    "share_noite": "Noite",
}


def period_shares(positions: DataFrame) -> DataFrame:
    """Compute the fraction of each line's vehicle-hours in each period of the day."""
    shares = [
        (F.count_if(F.col("period") == period) / F.count("*")).alias(name)
        for name, period in SHARE_COLUMNS.items()
    ]
    return (
        positions.select("cod_linha", "prefixo", *HOUR)
        .dropna()
        .distinct()
        .withColumn("period", day_period(F.col("hh")))
        .groupBy("cod_linha")
        .agg(*shares)
    )


def line_profile_clusters(
    positions: DataFrame, n_clusters: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Cluster lines by period shares with k-means, e.g. into commuter, all-day and night lines.

    Fits ``n_restarts`` seeded models and keeps the one with the lowest training cost. ``distance``
    is the Euclidean distance from a line's shares to its cluster centroid.
    """
    lines, metrics = materialize_with_metrics(
        period_shares(positions), lines=F.count("*")
    )
    if not metrics["lines"]:
        return lines.withColumns(
            {"cluster": F.lit(0).cast("bigint"), "distance": F.lit(0.0)}
        )
    features = lines.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    kmeans = KMeans(k=n_clusters, predictionCol="cluster", maxIter=100, tol=1e-9)
    models = [kmeans.setSeed(seed).fit(features) for seed in range(n_restarts)]
    lines = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    centroids = lines.groupBy("cluster").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS]
    )
    squared_diffs = [
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS
    ]
    # Safe to broadcast: one row per cluster.
    return lines.join(F.broadcast(centroids), "cluster").select(
        "cod_linha",
        *SHARE_COLUMNS,
        F.col("cluster").cast("bigint"),
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )
