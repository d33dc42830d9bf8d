"""Tests for training and scoring the quality and toxicity classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm.examples import sample_labelled_documents
from kerbline.llm.factorization import FactorizationMachine, TrainingConfig
from kerbline.llm.quality import QualityModel, fit_quality
from kerbline.llm.toxicity import fit_toxicity
from tests.llm.samples import generate_prose, table, texts, words

LABEL_SCHEMA = "doc_id long, label int"


def score_samples(spark, model, samples):
    scored = texts(spark, enumerate(samples)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored.collect())]


def fit_model(spark, fit_fn, examples, **fit_kwargs):
    documents = texts(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    labels = table(
        spark, [(i, label) for i, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    return fit_fn(documents, labels, **fit_kwargs)


def test_sample_is_bounded_and_deduplicated(spark):
    documents = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (4, "b"),
        (5, None),
        (6, "c"),
        (None, "d"),
    ]
    labels = [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 0),
        (6, None),
        (None, 1),
        (7, 1),
    ]
    documents = texts(spark, documents)
    labels = table(spark, labels, LABEL_SCHEMA)

    assert sorted(sample_labelled_documents(documents, labels, 99).collect()) == [
        ("", 0),
        ("a", 1),
        ("b", 0),
    ]
    assert sample_labelled_documents(documents, labels, 2).count() <= 2


def test_quality_model_detects_corruption_anywhere_in_text(spark):
    # Generate synthetic low-quality examples by corrupting prose.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(word for word in text.split()[:8] for _ in range(12)),
    ]
    examples = [(generate_prose(seed, 20 + seed**2 // 9), 1) for seed in range(150)]
    examples += [
        (corruptions[seed % 3](text), 0) for seed, (text, _) in enumerate(examples[::2])
    ]
    model = fit_model(spark, fit_quality, examples)
    unseen = generate_prose(999, 300)

    corrupted = [corrupt(unseen) for corrupt in corruptions] + [
        unseen + corruptions[0](generate_prose(9, 200_000))
    ]
    clean_score, null_score, empty_score, *corrupted_scores = score_samples(
        spark, model, [unseen, None, "", *corrupted]
    )

    assert clean_score > 0.9 and max(corrupted_scores) < 0.1
    assert 0 <= null_score == pytest.approx(empty_score) and empty_score <= 1


def test_quadratic_posterior_matches_gaussian_densities():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(0, 3, (300, 3)), rng.normal(0, 1, (600, 3))])
    labels = np.repeat([0, 1], [300, 600])

    def weighted_density(class_points):
        centred = points - class_points.mean(axis=0)
        covariance = np.cov(class_points.T, bias=True)
        exponent = np.einsum("ni,ij,nj->n", centred, np.linalg.inv(covariance), centred)
        return (
            (len(class_points) + 1)
            * np.exp(-exponent / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    negative_density = weighted_density(points[:300])
    positive_density = weighted_density(points[300:])
    posterior = QualityModel.estimate(points, labels, 0, 0).probability(points)
    assert posterior == pytest.approx(
        positive_density / (negative_density + positive_density)
    )
    assert np.mean((posterior > 0.5) == labels) > 0.85


def test_toxicity_model_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic data: each insult is toxic towards one fictional group and harmless otherwise.
    phrases = {"vermin zorbs": 1, "trash quilts": 0, "trash blicks": 1}
    phrases |= {"vermin blicks": 0, "trash zorbs": 0, "vermin quilts": 0}
    examples = [
        (f"{p} {generate_prose(i, 4)}", label)
        for i in range(80)
        for p, label in phrases.items()
    ]
    unseen = pa.array([f"{generate_prose(999, 4)} {phrase}" for phrase in phrases])

    def fit_predict(rank):
        model = fit_model(
            spark,
            fit_toxicity,
            examples,
            min_evidence=0,
            training=TrainingConfig(rank=rank),
        )
        return [int(score >= 0.5) for score in model.probability(unseen).to_pylist()]

    assert fit_predict(rank=4) == list(phrases.values()) != fit_predict(rank=0)


def test_toxicity_model_detects_single_insult_at_end_of_long_text(spark):
    # The insult is made up for the test.
    examples = [
        (generate_prose(i, 40) + " Gronkface!" * (i < 40), int(i < 40))
        for i in range(300)
    ]
    long_text = generate_prose(1_000, 200_000)

    model = fit_model(spark, fit_toxicity, examples)
    toxic_score, *benign_scores = score_samples(
        spark, model, [f"{long_text} “GRONKFACES”", long_text, None, "", "?!"]
    )

    assert toxic_score > 0.5 > max(benign_scores)


def test_toxicity_model_distinguishes_multiple_stem_matches_from_one(spark):
    # Synthetic data: toxic texts have three words sharing a stem; benign texts have at most one.
    def make_text_with_stem(seed, n_forms):
        return " ".join(
            [
                generate_prose(seed, 400),
                *(f"gronkl{suffix}" for suffix in words(seed, n_forms)),
            ]
        )

    examples = [
        (make_text_with_stem(i, (3, 1, 0)[i % 3]), int(i % 3 == 0)) for i in range(150)
    ]

    model = fit_model(spark, fit_toxicity, examples)
    toxic_score, *benign_scores = score_samples(
        spark, model, [make_text_with_stem(999, n_forms) for n_forms in (3, 1, 0)]
    )

    assert toxic_score > 0.9 and max(benign_scores) < 0.1


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.1, rng.normal(size=4), rng.normal(size=(2, 4)))
    rows = np.array([0, 0, 0, 1])
    features = np.array([0, 1, 3, 2])
    labels = np.array([1, 0])

    def loss():
        return -np.log(np.abs(1 - labels - model.probability(rows, features, 2))).mean()

    interaction_sum = np.triu(model.factors.T @ model.factors, 1)[
        np.ix_([0, 1, 3], [0, 1, 3])
    ].sum()
    log_odds = 0.1 + model.weights[[0, 1, 3]].sum() + interaction_sum
    assert model.probability(rows, features, 2)[0] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    initial_loss = loss()
    factor_gradients = model.gradients(rows, features, labels)[2]
    model.factors[1, 3] += 1e-7
    assert (loss() - initial_loss) / 1e-7 == pytest.approx(
        factor_gradients[1, 3], rel=1e-4
    )


@pytest.mark.parametrize("examples", [0, 3])
def test_models_trained_on_empty_or_clean_data_reject_nothing(spark, examples):
    quality_model = fit_model(
        spark, fit_quality, [(generate_prose(i, 30), 1) for i in range(examples)]
    )
    toxicity_model = fit_model(
        spark, fit_toxicity, [(generate_prose(i, 30), 0) for i in range(examples)]
    )

    assert (
        score_samples(spark, quality_model, ["any"])[0]
        >= 0.5
        > score_samples(spark, toxicity_model, ["any"])[0]
    )
    assert (
        score_samples(spark, quality_model, [])
        == score_samples(spark, toxicity_model, [])
        == []
    )
