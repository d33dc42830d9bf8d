"""A small causal self-attention language model with backpropagation, implemented in NumPy.

A single head attends over the embeddings of the current and preceding tokens, with a learned bias
for each pair of positions. A ReLU layer and a residual connection produce the hidden state from
which a hierarchical softmax predicts the next token.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbline.llm.arrays import lengths_to_offsets, concat_ranges
from kerbline.llm.softmax_tree import SoftmaxTree

_BATCH_WINDOWS = 512
# AdaGrad learning rate for each parameter table.
_LEARNING_RATES = {
    "embeddings": 0.3,
    "positions": 0.1,
    "query": 0.03,
    "from_own": 0.1,
    "from_mixed": 0.1,
    "choices": 0.3,
    "biases": 0.1,
}


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions: embedding ``width``, ``context`` length in tokens and window ``stride``.

    A window predicts only its last ``stride`` tokens. Earlier tokens overlap with the previous
    window, which has already predicted them.
    """

    width: int = 8
    context: int = 16
    stride: int = 12


class AttentionModel:
    """Attention model whose parameters and AdaGrad accumulators are views of one flat ``vector``.

    The tree's last token is the boundary token (``border``), which starts and ends every text.
    """

    def __init__(
        self, config: ModelConfig, tree: SoftmaxTree, vector: np.ndarray | None = None
    ) -> None:
        self.shape = config
        self.tree = tree
        self.border = tree.size - 1
        shapes = {
            "embeddings": (tree.size, config.width),
            "positions": (config.stride, config.context),
            **dict.fromkeys(
                ("query", "from_own", "from_mixed"), (config.width, config.width)
            ),
            "choices": (tree.size - 1, config.width),
            "biases": (tree.size - 1, 1),
        }
        offsets = lengths_to_offsets(
            [rows * (columns + 1) for rows, columns in shapes.values()]
        )
        self.vector = np.zeros(offsets[-1], np.float32) if vector is None else vector
        self.tables, self._squares = {}, {}
        for (name, (rows, columns)), part in zip(
            shapes.items(), np.split(self.vector, offsets[1:])
        ):
            self._squares[name], self.tables[name] = part[:rows], part[rows:].reshape(
                rows, columns
            )
        distances = np.arange(-config.stride, 0)[:, None] - np.arange(
            -config.context, 0
        )
        self._causal = distances >= 0
        if vector is None:
            # The output weights start at zero, so the initial model is the tree's unigram model.
            rng = np.random.default_rng(0)
            for name in ("embeddings", "from_own", "from_mixed"):
                self.tables[name][:] = rng.normal(0, config.width**-0.5, shapes[name])
            self.tables["positions"][:] = -np.abs(distances - 1) / 2
            self.tables["biases"][:, 0] = tree.log_odds

    def windows(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into windows that predict each token, including end of text, exactly once.

        Returns the windows, each extended by its next token, and a mask of non-padding targets.
        Windows never cross text boundaries.
        """
        context = self.shape.context
        stride = self.shape.stride
        left_pad = context - stride + 1
        window_counts = lengths // stride + 1
        offsets = lengths_to_offsets(left_pad + window_counts * stride)
        padded = np.full(offsets[-1], self.border, token_ids.dtype)
        padded[concat_ranges(offsets[:-1] + left_pad, lengths)] = token_ids
        starts = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        windows = sliding_window_view(padded, context + 1)[
            np.repeat(offsets[:-1], window_counts) + starts
        ]
        return (
            windows,
            np.arange(stride) <= (np.repeat(lengths, window_counts) - starts)[:, None],
        )

    def log_probability(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, including its end-of-text token."""
        windows, mask = self.windows(token_ids, lengths)
        targets = windows[:, -self.shape.stride :].ravel()
        stride = self.shape.stride
        states = np.empty((len(targets), self.shape.width), self.vector.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            end = start + _BATCH_WINDOWS
            states[start * stride : end * stride] = self._forward(
                windows[start:end, :-1]
            ).states
        log_probs = self.tree.log_probability(
            states, targets, self.tables["choices"], self.tables["biases"]
        )
        return np.add.reduceat(
            log_probs[mask.ravel()],
            lengths_to_offsets(lengths + 1)[:-1],
            dtype=np.float64,
        )

    def learn(
        self, token_ids: np.ndarray, lengths: np.ndarray, min_steps: int, seed: int
    ) -> None:
        """Train for one or more full epochs, until at least ``min_steps`` steps have run."""
        rng, (windows, mask) = np.random.default_rng(seed), self.windows(
            token_ids, lengths
        )
        steps_per_epoch = -(-len(windows) // _BATCH_WINDOWS)
        for _ in range(max(-(-min_steps // steps_per_epoch), 1)):
            for batch_indices in np.array_split(
                rng.permutation(len(windows)), steps_per_epoch
            ):
                batch = windows.take(batch_indices, axis=0).astype(np.intp)
                targets = batch[:, -self.shape.stride :].ravel()
                branches, depths = self.tree.sample_choices(targets, rng)
                weights = depths * mask.take(batch_indices, axis=0).ravel()
                for name, sparse_grad in self.gradients(
                    batch[:, :-1], branches, weights
                ).items():
                    self._step(name, *sparse_grad)

    def gradients(
        self, inputs: np.ndarray, branches: np.ndarray, weights: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Compute gradients of the weighted log loss for one tree branch per target position.

        Returns the affected row indices and their gradients for each parameter table.
        """
        tables, cache = self.tables, self._forward(inputs)
        nodes = (branches >> 1).astype(np.intp)
        query_shape = cache.queries.shape
        node_weights = tables["choices"].take(nodes, axis=0)
        logits = _row_sums(cache.states * node_weights) + tables["biases"].take(nodes)
        labels = (1 - (branches & 1)).astype(logits.dtype)
        grad_logits = ((0.5 + 0.5 * np.tanh(logits / 2) - labels) * weights)[:, None]

        grad_state = grad_logits * node_weights
        grad_layer = grad_state * (cache.layer > 0)
        grad_context = grad_layer @ tables["from_mixed"].T
        grad_score = grad_context.reshape(query_shape) @ cache.embedded.mT
        grad_score -= _row_sums(grad_context * cache.mixed).reshape(len(inputs), -1, 1)
        grad_score *= cache.attention
        grad_query = (grad_score @ cache.embedded).reshape(grad_state.shape)
        grad_token = grad_layer @ tables["from_own"].T
        grad_token += grad_state
        grad_token += grad_query @ tables["query"].T
        # Embeddings are both values and keys. One matmul for both gradients halves the BLAS calls.
        coefficients = np.hstack([cache.attention, grad_score])
        grad_embedded = coefficients.mT @ np.hstack(
            [grad_context.reshape(query_shape), cache.queries]
        )
        grad_embedded[:, -self.shape.stride :] += grad_token.reshape(query_shape)

        all_rows = np.arange(self.shape.width)
        node_groups = _factorize_indices(nodes)
        return {
            "embeddings": _sum_by_index(
                *_factorize_indices(inputs.ravel()), grad_embedded
            ),
            "positions": (np.arange(self.shape.stride), grad_score.sum(axis=0)),
            "query": (all_rows, cache.own.T @ grad_query),
            "from_own": (all_rows, cache.own.T @ grad_layer),
            "from_mixed": (all_rows, cache.mixed.T @ grad_layer),
            "choices": _sum_by_index(*node_groups, grad_logits * cache.states),
            "biases": _sum_by_index(*node_groups, grad_logits),
        }

    def _forward(self, inputs: np.ndarray) -> SimpleNamespace:
        """Run masked attention on a batch of windows, returning activations for backpropagation."""
        tables, (width, stride) = self.tables, (self.shape.width, self.shape.stride)
        embedded = tables["embeddings"].take(inputs, axis=0)
        token_vectors = embedded[:, -stride:].reshape(-1, width)
        queries = (token_vectors @ tables["query"]).reshape(-1, stride, width)
        attention = queries @ embedded.mT
        np.exp(attention.clip(-30, 30, out=attention), out=attention)
        attention *= np.exp(tables["positions"]) * self._causal
        attention /= _row_sums(attention).reshape(-1, stride, 1)
        context_vectors = (attention @ embedded).reshape(-1, width)
        layer = token_vectors @ tables["from_own"]
        layer += context_vectors @ tables["from_mixed"]
        layer.clip(0, np.inf, out=layer)
        return SimpleNamespace(
            embedded=embedded,
            own=token_vectors,
            queries=queries,
            attention=attention,
            mixed=context_vectors,
            layer=layer,
            states=token_vectors + layer,
        )

    def _step(self, name: str, rows: np.ndarray, gradient: np.ndarray) -> None:
        table = self.tables[name]
        accumulator = self._squares[name]
        accumulator[rows] = sum_squares = (
            accumulator.take(rows) + _row_sums(gradient**2) / gradient.shape[1]
        )
        learning_rates = _LEARNING_RATES[name] / np.sqrt(sum_squares + 1)
        table[rows] = table.take(rows, axis=0) - gradient * learning_rates[:, None]


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a matrix product, which is much faster than ``sum``."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


def _factorize_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(codes, uniques)`` for row indices, such that ``uniques[codes] == indices``."""
    lookup = np.empty(indices.max() + 1, np.intp)
    positions = np.arange(len(indices))
    # After this scatter, exactly one occurrence of each index maps back to its own position.
    lookup[indices] = positions
    uniques = indices.compress(lookup.take(indices) == positions)
    lookup[uniques] = positions[: len(uniques)]
    return lookup.take(indices), uniques


def _sum_by_index(
    codes: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum vectors by table row, where ``codes`` holds each vector's index into ``rows``."""
    vectors = values.reshape(len(codes), -1)
    sums = np.zeros((len(rows), vectors.shape[1]), values.dtype)
    # View pairs of components as complex numbers to halve the number of scatter-adds.
    view_dtype = (
        values.dtype
        if vectors.shape[1] % 2
        else np.result_type(values.dtype, np.complex64)
    )
    for total, component in zip(sums.view(view_dtype).T, vectors.view(view_dtype).T):
        np.add.at(total, codes, component)
    return rows, sums
