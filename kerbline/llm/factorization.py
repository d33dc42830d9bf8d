"""A second-order factorization machine over binary features (Rendle, 2010), in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class TrainingConfig:
    """The ``rank`` of the latent factors and the proximal AdaGrad hyperparameters.

    ``decay`` and ``factor_decay`` are L2 penalties relative to the log loss summed over all examples.
    """

    rank: int = 4
    steps: int = 1_500
    batch: int = 256
    rate: float = 1.0
    factor_rate: float = 0.05
    decay: float = 0.3
    factor_decay: float = 5.0
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Binary classifier with a global ``bias`` and a weight and ``factors`` column per feature.

    Each pair of co-occurring features adds the inner product of their factors to the log odds.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        training: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Fit to 0/1 ``labels``. ``features`` concatenates each example's distinct feature ids."""
        rng = np.random.default_rng(training.seed)
        n_examples = len(labels)
        model = cls(
            float(np.log((labels.sum() + 0.5) / (n_examples - labels.sum() + 1))),
            np.zeros(n_features),
            rng.normal(0, 0.01, (training.rank, n_features)),
        )
        offsets = lengths_to_offsets(lengths)
        batch_size = min(training.batch, n_examples)
        grad_sq_sums = [
            1e-8,
            np.full(n_features, 1e-4),
            np.full(model.factors.shape, 1e-8),
        ]
        for _ in range(training.steps if n_examples else 0):
            batch = rng.choice(n_examples, batch_size, replace=False)
            rows = np.repeat(np.arange(batch_size), lengths[batch])
            batch_features = features[
                concat_ranges(offsets[batch], lengths[batch])
            ].astype(np.intp)
            gradients = model.gradients(rows, batch_features, labels[batch])
            grad_sq_sums = [
                acc + np.square(grad) for acc, grad in zip(grad_sq_sums, gradients)
            ]
            rates = (training.rate, training.rate, training.factor_rate)
            bias_lr, weight_lr, factor_lr = (
                r / np.sqrt(s) for r, s in zip(rates, grad_sq_sums)
            )

            model.bias -= bias_lr * gradients[0]
            model.weights -= weight_lr * gradients[1]
            model.weights /= 1 + weight_lr * training.decay / n_examples
            model.factors -= factor_lr * gradients[2]
            model.factors /= 1 + factor_lr * training.factor_decay / n_examples
        return model

    def probability(
        self, rows: np.ndarray, features: np.ndarray, n_examples: int
    ) -> np.ndarray:
        """Predict positive-class probabilities from distinct (example index, feature id) pairs."""
        return self._forward(rows, features, n_examples)[0]

    def gradients(
        self, rows: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows, features, len(labels))
        errors = (probabilities - labels) / len(labels)
        n_features = len(self.weights)
        weight_grad = np.bincount(features, errors[rows], n_features)
        factor_grad = -self.factors * weight_grad
        for gradient, factor_sum in zip(factor_grad, factor_sums):
            gradient += np.bincount(features, (errors * factor_sum)[rows], n_features)
        return errors.sum(), weight_grad, factor_grad

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, n_examples: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and per-example factor sums.

        Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
        """
        factor_sums = [
            np.bincount(rows, factor[features], n_examples) for factor in self.factors
        ]
        linear_terms = self.weights - np.square(self.factors).sum(axis=0) / 2
        log_odds = self.bias + np.bincount(rows, linear_terms[features], n_examples)
        log_odds += sum(np.square(factor_sum) / 2 for factor_sum in factor_sums)
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums
