"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

* ``documents.parquet``: ``doc_id``, ``text``, ``lang`` and ``source``.
* ``labels.parquet``: ``quality`` and ``toxic`` as 0 or 1, for some ``doc_id`` values.
* ``benchmark.parquet``: the ``item_id`` and ``text`` of evaluation items.
* ``embeddings.parquet``: ``vec_id``, ``embedding`` and ``label``.
* ``pages.parquet``: ``page_id``, ``url`` and ``html``.

Set the ``TOKENIZER_DIR`` environment variable to the directory containing the tokenizer file.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.errors import MissingInputError
from kerbline.llm.decontamination import find_contamination
from kerbline.llm.embedding_dedup import find_embedding_components
from kerbline.llm.jaccard_join import cluster_by_jaccard
from kerbline.llm.language_id import fit_profiles
from kerbline.llm.language_model import score_corpus
from kerbline.llm.packing import pack_documents
from kerbline.llm.quality import QualityModel, fit_quality
from kerbline.llm.subwords import SubwordTokenizer
from kerbline.llm.toxicity import ToxicityModel, fit_toxicity
from kerbline.llm.url_filter import apply_url_rules
from kerbline.llm.web_archive import archive_pages, base32_sha1, read_pages
from kerbline.scratch import new_folder

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words overlapping benchmark passages and the matched items for each document."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return (
        find_contamination(documents, benchmark)
        .per_document()
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            "contaminated",
            F.size("near_item_ids").cast("long").alias("n_near_items"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    return _classify_documents(
        spark, data_dir, train_quality_model(spark, data_dir), MIN_QUALITY
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a connected component of near duplicates with the same label."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pieces of all training sequences, each with a checksum of its token ids."""
    return pack_training_pieces(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return their payload metadata."""
    warc_dir = new_folder(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), warc_dir)
    return read_pages(spark, warc_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the corpus."""
    return score_corpus(
        read_table(spark, data_dir, "documents"), _in_fold(1, of=5), _load_tokenizer()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return _classify_documents(
        spark, data_dir, train_toxicity_model(spark, data_dir), MIN_TOXICITY
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page's URL."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rule_array)).toDF("verdict", "host", "path")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = fit_profiles(documents.filter(~held_out)).identify(F.col("text"))
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr("doc_id", "held_out", "guess.lang AS lang_pred", "guess.score")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, holding out 20%."""
    return fit_quality(*_load_training_data(spark, data_dir, "quality"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir``, holding out 20%."""
    return fit_toxicity(*_load_training_data(spark, data_dir, "toxic"))


def pack_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents so that every sequence matches the source mixture of the corpus."""
    return pack_documents(documents, _load_tokenizer(), END_ID)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _load_training_data(
    spark: SparkSession, data_dir: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    documents = read_table(spark, data_dir, "documents")
    return documents, labels.select("doc_id", F.col(label_col).alias("label"))


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    model: QualityModel | ToxicityModel,
    threshold: float,
) -> DataFrame:
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _load_tokenizer() -> SubwordTokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return SubwordTokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
