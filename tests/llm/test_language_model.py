"""Tests that the attention model is causal and normalized, and the unigram baseline is exact."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm.attention import AttentionModel, ModelConfig
from kerbline.llm.language_model import TrainingSchedule, score_corpus
from kerbline.llm.softmax_tree import SoftmaxTree
from kerbline.llm.texts import WordBatch
from kerbline.llm.unigram import UnigramModel
from tests.llm import brute_force
from tests.llm.samples import generate_prose, texts

SHAPE = ModelConfig(width=4, context=6, stride=4)
BORDER = 6


@pytest.fixture
def network():
    tree = SoftmaxTree.from_counts(np.array([50, 20, 0, 7, 3, 1, 5]))
    n_params = len(AttentionModel(SHAPE, tree).vector)
    return AttentionModel(
        SHAPE, tree, np.random.default_rng(0).normal(0, 0.5, n_params)
    )


def next_token_probabilities(network, prefix_ids):
    """Compute the next-token distribution for a prefix of one window, without batching."""
    tables, tree = network.tables, network.tree
    embeddings = tables["embeddings"][prefix_ids]
    row = len(prefix_ids) - 1 - (SHAPE.context - SHAPE.stride)
    last_embedding = embeddings[-1]
    weights = np.exp(
        embeddings @ (last_embedding @ tables["query"])
        + tables["positions"][row, : len(prefix_ids)]
    )
    context = weights @ embeddings / weights.sum()
    state = last_embedding + np.maximum(
        last_embedding @ tables["from_own"] + context @ tables["from_mixed"], 0
    )
    branch_probs = 1 / (1 + np.exp(-tables["choices"] @ state - tables["biases"][:, 0]))

    def path_probability(entry):
        node, branch = divmod(tree.entries[entry], 2)
        return (
            1
            if node < 0
            else abs(branch - branch_probs[node]) * path_probability(tree.size + node)
        )

    return [path_probability(token) for token in range(tree.size)]


def test_batched_scores_match_unbatched_causal_reference(network):
    corpus = [[], [1, 2, 3], [0, 1, 2, 3], [5, 4, 3, 2, 1, 0, 0, 1, 2, 5, 5]]
    expected = []
    for ids in corpus:
        padded_ids = [BORDER] * 3 + ids + [BORDER]
        log_prob = 0
        for position in range(len(ids) + 1):
            probabilities = next_token_probabilities(
                network, padded_ids[position // 4 * 4 : position + 3]
            )
            assert sum(probabilities) == pytest.approx(1)
            log_prob += np.log(probabilities[padded_ids[position + 3]])
        expected.append(log_prob)

    actual = network.log_probability(
        np.uint16(sum(corpus, [])), np.array(list(map(len, corpus)))
    )

    assert actual == pytest.approx(expected)


def test_log_probability_is_finite_for_extreme_logits():
    tree = SoftmaxTree.from_counts(np.array([1, 1]))
    states = np.float32([[500], [500]])
    weights = np.float32([[1]])
    assert tree.log_probability(
        states, np.arange(2), weights, 0 * weights
    ).tolist() == [0, -500]


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs = rng.integers(7, size=(3, 6))
    branches = rng.integers(12, size=12)
    weights, tables = rng.random(12), network.tables

    def loss():
        nodes = branches // 2
        states = network._forward(inputs).states
        logits = (states * tables["choices"][nodes]).sum(1) + tables["biases"][nodes, 0]
        return weights @ np.logaddexp(0, np.where(branches % 2, logits, -logits))

    for name, (rows, gradient) in network.gradients(inputs, branches, weights).items():
        perturbation = 1e-8 * rng.normal(size=gradient.shape)
        initial_loss = loss()
        network.tables[name][rows] += perturbation
        assert loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_corpus_scores_match_unigram_reference_and_reflect_word_order(spark, subwords):
    rng = random.Random(0)
    sentences = ["the cat sat on a mat", "a dog ran to the park"]
    corpus = [" ".join(rng.choices(sentences, k=12)) for _ in range(60)]
    natural = " ".join(sentences * 6)
    shuffled = " ".join(rng.sample(natural.split(), 72))
    test_rows = [
        (100, natural),
        (101, shuffled),
        (102, None),
        (103, ""),
        (104, generate_prose(1, 150_000)),
    ]
    train_rows = [
        *enumerate(corpus),
        (3, corpus[3]),
        (None, "No\x0bid\xa0here É " + "x" * 99),
    ]
    documents_df = texts(spark, train_rows + test_rows)
    schedule = TrainingSchedule(2, 1_000, 100)

    def collect_scores(df):
        rows = score_corpus(
            df, F.col("doc_id") >= 100, subwords, schedule=schedule
        ).collect()
        assert len(rows) == len(train_rows + test_rows)
        return {row.doc_id: row for row in rows}

    actual = collect_scores(documents_df)
    ids, all_texts = zip(*train_rows, *test_rows)
    for doc_id, expected in zip(
        ids, brute_force.unigram_scores(all_texts[:-5], all_texts)
    ):
        assert actual[doc_id][2:6] == pytest.approx(expected)
    assert actual[100].score > actual[100].base_score > actual[101].score
    assert (
        actual[102].score == pytest.approx(actual[103].score)
        and actual[103].n_subwords == 1
    )
    assert collect_scores(documents_df.repartition(5))[104].score == pytest.approx(
        actual[104].score
    )


def test_common_word_lookup_does_not_change_scores(spark):
    corpus = [generate_prose(seed, 80).lower() for seed in range(9)]
    model = UnigramModel.fit(texts(spark, enumerate(corpus[:6])), max_common=10)
    word_stats = pa.table(
        {"row": range(9), **model.common.tally(WordBatch.of(pa.array(corpus)))}
    )

    actual = sorted(model.score(spark.createDataFrame(word_stats)).collect())

    assert 1 < len(model.common.keys) <= 11
    assert np.allclose(
        [row[1:] for row in actual], brute_force.unigram_scores(corpus[:6], corpus)
    )


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_empty_training_set_gives_uniform_distribution(spark, subwords, rows):
    actual = score_corpus(texts(spark, rows), F.lit(True), subwords).collect()
    uniform_score = pytest.approx(-2 * np.log10(subwords.size + 1), rel=1e-5)
    assert actual == [(1, True, 2, 0, 0, pytest.approx(0), uniform_score, 2)] * len(
        rows
    )
