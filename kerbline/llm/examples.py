"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.texts import sanitize_text
from kerbline.scratch import IterationStore


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``max_examples`` documents, sampled by id hash.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or
    1 are ignored. Duplicate ids keep their maximum label and text. Identical texts are also
    deduplicated and take the majority label, so heavily duplicated pages get no extra weight.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .groupBy("text")
        .agg(F.round(F.avg("label")).cast("int").alias("label"))
    )
    return IterationStore(documents.sparkSession, "examples").save(examples)
