"""Toxicity classification using a factorization machine over hashed terms.

Each term has a weight and a vector of latent factors. Their inner products capture pairwise
interactions, such as an insult co-occurring with the mention of a group. Features are binary, so
one abusive sentence is not diluted by a long page. A term sets a second feature when it occurs in
several word forms, which distinguishes sustained abuse from an isolated word resembling an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import count_values, to_list_array
from kerbline.llm.examples import sample_labelled_documents
from kerbline.llm.factorization import FactorizationMachine, TrainingConfig
from kerbline.llm.texts import WordBatch, hash_strings, map_texts, iter_slices
from kerbline.shipping import ship_library

HASH_BITS = 40
STEM_LETTERS = (4, 5, 6)

_SEPARATOR_PATTERN = r"[^\pL\pM\pN ]+"
_COUNT_BATCH_BYTES = 4 << 20


def extract_hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, term id) pairs and the hash of each term id.

    Terms are lowercased words and their prefixes, which act as stems shared by inflected forms.
    Each term has a second hash, emitted for texts in which several distinct words share the term.
    """
    words = WordBatch.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _SEPARATOR_PATTERN, " "))
    )
    stems = [
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in STEM_LETTERS
    ]
    full_hashes = hash_strings(pa.concat_arrays([words.vocabulary, *stems]))
    term_ids, hashes = pd.factorize(
        (full_hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    )
    rows, term_ids, form_counts = _count_word_forms(
        words, term_ids.reshape(1 + len(stems), -1)
    )
    level_masks = [form_counts >= 1, form_counts >= 2]
    pair_indices, levels = np.nonzero(np.stack(level_masks, axis=1))
    level_hashes = hashes[:, None] * len(level_masks) + np.arange(len(level_masks))
    return (
        rows[pair_indices],
        term_ids[pair_indices] * len(level_masks) + levels,
        level_hashes.ravel(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization ``machine`` and the hashed ``terms`` selected as its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Score each text from 0 (non-toxic) to 1 (toxic). Nulls are scored as empty strings."""
        return map_texts(text, self.probability, "double")

    def probability(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in a small batch."""
        return pa.array(
            self.machine.probability(*_extract_features(texts, self.terms), len(texts))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
    min_evidence: float = 10.83,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``label`` is 1 (toxic) or 0 (non-toxic).

    Uses at most ``max_examples`` documents, chosen by ``sample_labelled_documents``. The features
    are the ``max_terms`` terms most associated with the label, among those with a G statistic of at
    least ``min_evidence`` (by default, the 0.1% significance level). Feature indices are collected
    to the driver instead of the texts. If there are no toxic examples, every text scores below 0.5.
    """
    examples_df = sample_labelled_documents(documents, labels, max_examples)
    terms = _select_informative_terms(examples_df, max_terms, min_evidence)

    def featurize(texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(texts, terms)
        return to_list_array(
            features.astype(np.int32), np.bincount(rows, minlength=len(texts))
        )

    table = examples_df.select(
        F.xxhash64("text").alias("order"),
        map_texts(F.col("text"), featurize, "array<int>").alias("features"),
        "label",
    ).toArrow()
    table = table.sort_by("order")
    machine = FactorizationMachine.fit(
        pc.list_flatten(table["features"]).to_numpy(),
        pc.list_value_length(table["features"]).to_numpy(),
        table["label"].to_numpy(),
        len(terms),
        training,
    )
    return ToxicityModel(terms, machine)


def _count_word_forms(
    words: WordBatch, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted (row index, term id) pairs and the distinct word count of each pair.

    The first row of ``term_ids`` covers the full words, and each later row one stem length.
    """
    stride = max(term_ids.size, 1)
    should_count = term_ids != term_ids[0]
    should_count[0] = True
    rows, word_ids = np.divmod(count_values(words.rows * stride + words.ids)[0], stride)
    pair_keys, form_counts = count_values(
        (rows * stride + term_ids[:, word_ids])[should_count[:, word_ids]]
    )
    return *np.divmod(pair_keys, stride), form_counts


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs, with features indexing ``terms``."""
    rows, term_ids, hashes = extract_hashed_terms(texts)
    features = pd.Index(terms).get_indexer(hashes)[term_ids]
    return rows[features >= 0], features[features >= 0]


def _select_informative_terms(
    examples_df: DataFrame, max_terms: int, min_evidence: float
) -> np.ndarray:
    """Select the top hashed terms by the G statistic of term presence against the label."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _COUNT_BATCH_BYTES):
                rows, term_ids, hashes = extract_hashed_terms(batch["text"][row_slice])
                is_toxic = batch["label"][row_slice].to_numpy()[rows] == 1
                counts = [
                    np.bincount(ids, minlength=len(hashes))
                    for ids in (term_ids, term_ids[is_toxic])
                ]
                term_counts = pa.record_batch(
                    [hashes, *counts], ["term", "texts", "toxic"]
                )
                yield term_counts.filter(counts[0] > 0)

    ship_library(examples_df.sparkSession)
    totals = examples_df.selectExpr("count(*)", "count_if(label = 1)").first()
    total_texts, total_toxic = map(F.lit, totals)
    n_texts, n_toxic = F.sum("texts"), F.sum("toxic")
    split_loglik = _log_likelihood(n_toxic, n_texts) + _log_likelihood(
        total_toxic - n_toxic, total_texts - n_texts
    )
    ranked_df = (
        examples_df.mapInArrow(count_terms, "term long, texts long, toxic long")
        .groupBy("term")
        .agg(
            F.abs(2 * (split_loglik - _log_likelihood(total_toxic, total_texts))).alias(
                "evidence"
            )
        )
        .filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "term")
    )
    return np.array([row.term for row in ranked_df.take(max_terms)], np.int64)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    success_term, failure_term = (
        F.when(n > 0, n * F.log(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )
    return success_term + failure_term
