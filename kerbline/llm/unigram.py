"""An exact word unigram model, used as a baseline for language model scores.

Texts are split on ASCII whitespace, ASCII-lowercased and given one end-of-text token each. A token
with count ``c`` has probability ``(c + 0.5) / (N + 0.5 * (V + 1))``, where ``N`` is the total
number of training tokens and ``V`` is the vocabulary size.

The vocabulary grows with the corpus, so only a bounded number of common words are sent to every
task. All other words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import to_list_array
from kerbline.llm.texts import WordBatch, sanitize_text, iter_slices
from kerbline.llm.word_keys import KEY_BYTES, keys_equal, build_word_keys
from kerbline.scratch import IterationStore
from kerbline.shipping import ship_library

WORD_STATS_SCHEMA = (
    "n_words long, n_rare long, common_log_counts double, rare_words array<string>"
)

_SMOOTHING = 0.5
_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class CommonWords:
    """A lookup from the ``keys`` of frequent short words to the log10 of their smoothed counts."""

    hashes: pd.Index
    keys: np.ndarray
    log_counts: np.ndarray

    @classmethod
    def collect(cls, counts: DataFrame) -> CommonWords:
        """Collect a bounded table of word counts to the driver, always adding the empty string."""
        table = counts.toArrow()
        words = pa.concat_arrays(
            [pa.array([""]), *table["word"].cast(pa.string()).chunks]
        )
        (keys, hashes), counts = (
            build_word_keys(words),
            np.r_[0, table["count"].to_numpy()],
        )
        hashes, indices = np.unique(hashes, return_index=True)
        return cls(
            pd.Index(hashes), keys[indices], np.log10(counts[indices] + _SMOOTHING)
        )

    def tally(self, words: WordBatch) -> dict[str, np.ndarray | pa.Array]:
        """Compute the ``WORD_STATS_SCHEMA`` columns: sum common-word log counts, list rare words."""
        keys, hashes = build_word_keys(words.vocabulary)
        indices = self.hashes.get_indexer(hashes)
        is_common = keys_equal(self.keys.take(indices, axis=0), keys)
        rare_indices = np.flatnonzero(~is_common[words.ids])
        rare_per_text = np.bincount(
            words.rows[rare_indices], minlength=len(words.counts)
        )
        return {
            "n_words": words.counts,
            "n_rare": rare_per_text,
            "common_log_counts": words.total(self.log_counts[indices] * is_common),
            "rare_words": to_list_array(
                words.vocabulary.take(words.ids[rare_indices]), rare_per_text
            ),
        }


@dataclass(frozen=True)
class UnigramModel:
    """The ``counts`` of all words, a lookup of ``common`` words, and training corpus totals."""

    common: CommonWords
    counts: DataFrame
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, documents: DataFrame, max_common: int = 1_000_000) -> UnigramModel:
        """Count the words in the ``text`` column. ``max_common`` affects only speed and memory."""
        ship_library(documents.sparkSession)
        counts_df = IterationStore(documents.sparkSession, "words").save(
            documents.select(sanitize_text("text").alias("text"))
            .mapInArrow(_count_words, "word string, count long")
            # Counts are already aggregated per batch, so skip Spark's map-side aggregation.
            .repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        count_bits = F.length(F.bin("count"))
        histogram = (
            counts_df.groupBy(count_bits).agg(F.count("*"), F.sum("count")).collect()
        )
        n_texts = documents.count()
        vocab_size = 0
        n_tokens = 0
        cutoff_bits = 0
        for bits, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
            vocab_size = vocab_size + bucket_words
            n_tokens = n_tokens + bucket_tokens
            if vocab_size > max_common:
                cutoff_bits = max(cutoff_bits, bits)
        is_common = (count_bits > cutoff_bits) & (F.octet_length("word") < KEY_BYTES)
        common_words = CommonWords.collect(counts_df.filter(is_common))
        return cls(
            common_words,
            counts_df,
            n_texts,
            n_tokens + n_texts,
            vocab_size + (n_texts > 0),
        )

    def score(self, word_stats_df: DataFrame) -> DataFrame:
        """Compute token counts and a log10 ``base_score`` per ``row``, which must be unique."""
        unseen_log_count = math.log10(_SMOOTHING)
        rare_stats_df = (
            word_stats_df.select("row", F.explode("rare_words").alias("word"))
            .join(self.counts.hint("merge"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("count") + _SMOOTHING) - unseen_log_count).alias(
                    "gain"
                ),
            )
        )
        n_tokens = F.col("n_words") + 1
        n_rare = F.col("n_rare")
        log_counts = (
            F.col("common_log_counts") + n_rare * unseen_log_count + F.col("gain")
        )
        log_total = math.log10(self.tokens + _SMOOTHING * (self.distinct + 1))
        base_score = (
            log_counts + math.log10(self.texts + _SMOOTHING) - n_tokens * log_total
        )
        return (
            word_stats_df.join(rare_stats_df, "row", "left")
            .fillna(0, ["found", "gain"])
            .select(
                "row",
                n_tokens.alias("n_tokens"),
                (n_tokens - n_rare + F.col("found") - int(self.texts == 0)).alias(
                    "n_known"
                ),
                F.lit(self.tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocabularies, counts = [], []
        for row_slice in iter_slices(batch["text"], _COUNT_BATCH_BYTES):
            words = WordBatch.of(pc.ascii_lower(batch["text"][row_slice]))
            vocabularies.append(words.vocabulary)
            counts.append(np.bincount(words.ids))
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        totals = np.bincount(merged.indices, np.concatenate(counts)).astype(np.int64)
        yield pa.record_batch({"word": merged.dictionary, "count": totals})
