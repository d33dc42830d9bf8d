"""Pipeline that turns raw documents into packed training windows.

Filters out low-quality and toxic documents, near duplicates and benchmark contamination, in that
order, then packs the rest. ``sf_dir`` is a dataset directory as described in
``kerbline.llm.queries``. Classifiers are always trained on that directory's labelled documents,
regardless of the DataFrame passed to a stage.

All stages accept empty tables, and all but the last pass extra columns through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm import queries
from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.jaccard_join import cluster_by_jaccard, deduplicate_by_cluster
from kerbline.scratch import IterationStore


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose ``text`` passes the quality classifier. Null text is treated as empty."""
    score = queries.train_quality_model(spark, sf_dir).score(docs["text"])
    return docs.filter(score >= queries.MIN_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose ``text`` is classified as toxic. Null text is treated as empty."""
    score = queries.train_toxicity_model(spark, sf_dir).score(docs["text"])
    return docs.filter(score < queries.MIN_TOXICITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate repeated rows.

    Rows with no id or no words are never treated as duplicates.
    """
    return deduplicate_by_cluster(docs, cluster_by_jaccard(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark passage. Rows with null text are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into training window pieces with their ids. Null text is treated as empty."""
    return queries.pack_training_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, saving each result to shared storage."""
    store = IterationStore(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store.save(stage(spark, docs, sf_dir))
    return docs
