"""Synthetic input data for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally or in their output.
COLLIDING_COLUMNS = (
    "id digest content size node bucket doc position term phrase start length order tokens queue "
    "ids score label host path token rule verdict payload original row stage held_out count kept"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, r)) for r in rows], to_arrow_schema(struct_type)
    )
    extra_columns = {
        name: F.lit("extra")
        for name in COLLIDING_COLUMNS
        if name not in struct_type.names
    }
    return (
        spark.createDataFrame(arrow_table, struct_type)
        .repartition(3)
        .withColumns(extra_columns)
    )


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from (``doc_id``, ``text``) rows."""
    return table(spark, rows, "doc_id long, text string")


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    letters = "abdeghiklmnorstu"
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random sentences from stop words and a small vocabulary."""
    rng = random.Random(seed)
    vocabulary = words(0, 300) + ["the", "of", "a", "to", "is"] * 40
    sampled_words = rng.choices(vocabulary, k=n_words)
    sentences = (
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, n_words, 9)
    )
    return " ".join(sentences)


def replace_random_words(original: list[str], seed: int, n_edits: int) -> list[str]:
    """Replace ``n_edits`` randomly chosen words with newly generated ones."""
    indices = random.Random(seed).sample(range(len(original)), n_edits)
    replacements = dict(zip(indices, words(seed + 1_000_000, n_edits)))
    return [replacements.get(i, word) for i, word in enumerate(original)]
