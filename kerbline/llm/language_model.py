"""Distributed training of the attention model on a full corpus, and document scoring.

Training makes one pass over all training tokens, split into a few stages of federated averaging. In
each stage, workers start from the same parameters and train on one bounded shard each, and their
updates are averaged (McMahan et al., "Communication-Efficient Learning of Deep Networks from
Decentralized Data", 2017). Texts are sharded by hash and updates are summed as fixed-point
integers, so the model is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import from_binary, to_binary
from kerbline.llm.attention import AttentionModel, ModelConfig
from kerbline.llm.softmax_tree import SoftmaxTree
from kerbline.llm.subwords import SubwordTokenizer
from kerbline.llm.texts import WordBatch, map_texts, iter_slices
from kerbline.llm.unigram import WORD_STATS_SCHEMA, UnigramModel
from kerbline.scratch import IterationStore

_PREPARED_SCHEMA = f"ids binary, n_ids long, {WORD_STATS_SCHEMA}"
_HELD_OUT = -1
_FIXED_POINT_SCALE = 1 << 24
# Use larger slices than usual, as much of the cost is per distinct word or token in a slice.
_TEXT_BATCH_BYTES = 4 << 20
_ID_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingSchedule:
    """The number of averaging stages, tokens per shard and minimum training steps per shard.

    On a small corpus, ``min_steps`` results in multiple epochs over each shard.
    """

    stages: int = 6
    learner_tokens: int = 4_000_000
    min_steps: int = 200


@dataclass(frozen=True)
class LanguageModel:
    """Serializable state of a trained model, sent to executors. Token ids have type ``dtype``."""

    shape: ModelConfig
    tree: SoftmaxTree
    vector: np.ndarray
    dtype: np.dtype

    @classmethod
    def train(
        cls,
        texts: DataFrame,
        tokenizer: SubwordTokenizer,
        config: ModelConfig,
        schedule: TrainingSchedule,
    ) -> LanguageModel:
        """Train on ``texts`` with columns ``ids``, ``n_ids``, ``order`` (a hash) and ``stage``."""
        tree = SoftmaxTree.from_counts(
            _count_token_ids(texts, tokenizer.size, tokenizer.dtype)
        )
        model = cls(config, tree, AttentionModel(config, tree).vector, tokenizer.dtype)
        stage_sizes = texts.groupBy("stage").agg(F.sum(F.col("n_ids") + 1))
        for stage, n_tokens in sorted(stage_sizes.collect()):
            model = model._after_stage(
                texts.filter(F.col("stage") == stage), n_tokens, schedule
            )
        return model

    def score(self, ids: Column) -> Column:
        """Return the log10 probability of each full text, including its end-of-text token."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = AttentionModel(self.shape, self.tree, self.vector)
            for texts in batches:
                chunks = (
                    from_binary(texts[span], self.dtype)
                    for span in iter_slices(texts, _ID_BATCH_BYTES)
                )
                log_probs = np.concatenate(
                    [network.log_probability(*chunk) for chunk in chunks]
                )
                yield pa.array(log_probs / math.log(10))

        return F.arrow_udf(score_batches, "double")(ids)

    def _after_stage(
        self, texts: DataFrame, n_tokens: int, schedule: TrainingSchedule
    ) -> LanguageModel:
        """Train one stage and return a model updated by the token-weighted mean shard delta."""
        n_shards = math.ceil(n_tokens / schedule.learner_tokens)

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("order")
            ids, lengths = from_binary(shard["ids"].combine_chunks(), self.dtype)
            network = AttentionModel(self.shape, self.tree, self.vector.copy())
            network.learn(
                ids, lengths, schedule.min_steps, seed=abs(shard["order"][0].as_py())
            )
            updated = np.flatnonzero(network.vector != self.vector)
            weight = (len(ids) + len(lengths)) * n_shards / n_tokens
            delta = (network.vector[updated] - self.vector[updated]) * (
                weight * _FIXED_POINT_SCALE
            )
            return pa.table({"parameter": updated, "change": delta.astype(np.int64)})

        shard_id = F.pmod(F.xxhash64("order"), F.lit(n_shards)).cast("int")
        deltas = (
            texts.select(shard_id.alias("learner"), "order", "ids")
            .repartitionById(n_shards, "learner")
            .groupBy("learner")
            .applyInArrow(train_shard, "parameter long, change long")
            .groupBy("parameter")
            .agg(
                F.sum(F.col("change").cast("decimal(20, 0)"))
                .cast("double")
                .alias("change")
            )
            .toArrow()
        )
        vector = self.vector.copy()
        mean_deltas = deltas["change"].to_numpy() / (n_shards * _FIXED_POINT_SCALE)
        vector[deltas["parameter"].to_numpy()] += mean_deltas
        return replace(self, vector=vector)


def score_corpus(
    documents: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    config: ModelConfig = ModelConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Train on the ``text`` of all rows that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out``, the unigram model's word counts and ``base_score``, the
    attention model's log10 probability as ``score``, and the token count including end-of-text as
    ``n_subwords``. Both models use ASCII-lowercased text.

    Null text is treated as empty, so only its end-of-text token is scored. A null ``held_out`` is
    treated as false. Each row is a separate text, including duplicates and rows with a null id.
    Without training rows, all subwords are equally likely. Other columns are ignored.
    """
    corpus = documents.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    unigram = UnigramModel.fit(corpus.filter(~F.col("held_out")))
    common_words = unigram.common

    def tokenize(texts: pa.Array) -> pa.StructArray:
        texts = pc.ascii_lower(texts)
        words = WordBatch.of(texts)
        ids, lengths = tokenizer.encode(texts, words)
        columns = {
            "ids": to_binary(ids, lengths),
            "n_ids": lengths,
            **common_words.tally(words),
        }
        return pa.record_batch(columns).to_struct_array()

    row_hash = F.xxhash64("doc_id", "text")
    stage = F.when(F.col("held_out"), _HELD_OUT).otherwise(
        F.pmod(row_hash, F.lit(schedule.stages))
    )
    prepared = corpus.select(
        "doc_id",
        "held_out",
        row_hash.alias("order"),
        stage.alias("stage"),
        map_texts(F.col("text"), tokenize, _PREPARED_SCHEMA, _TEXT_BATCH_BYTES).alias(
            "prepared"
        ),
    ).select("*", "prepared.*", F.monotonically_increasing_id().alias("row"))
    tokenized = IterationStore(documents.sparkSession, "subwords").save(
        prepared.drop("prepared"), "stage"
    )

    train_df = tokenized.filter(F.col("stage") != _HELD_OUT)
    model = LanguageModel.train(train_df, tokenizer, config, schedule)
    scores = tokenized.select(
        "row",
        "doc_id",
        "held_out",
        model.score(F.col("ids")).alias("score"),
        (F.col("n_ids") + 1).alias("n_subwords"),
    )
    unigram_scores = unigram.score(tokenized)
    return scores.join(unigram_scores, "row").select(
        "doc_id", "held_out", *unigram_scores.drop("row").columns, "score", "n_subwords"
    )


def _count_token_ids(texts: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    """Count each token id across all texts. The last entry is the end-of-text count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            counts[vocab_size] += len(batch)
            for chunk in iter_slices(batch["ids"]):
                counts += np.bincount(
                    from_binary(batch["ids"][chunk], dtype)[0], minlength=vocab_size + 1
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
    )
    totals = totals.agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size + 1)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts
