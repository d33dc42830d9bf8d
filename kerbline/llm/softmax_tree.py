"""Hierarchical softmax, where each token is a path of binary decisions (Morin and Bengio, 2005).

Probabilities sum to exactly one. Scoring a token takes roughly one logit per bit of its
information content, rather than one per vocabulary entry.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets, find_run_starts, iter_run_slices

_SMOOTHING = 0.05


@dataclass(frozen=True)
class SoftmaxTree:
    """A Huffman tree over tokens.

    Internal node ``n`` has left branch ``2 * n`` and right branch ``2 * n + 1``. ``entries`` holds
    the incoming branch of each token, then of each internal node, with -1 for the root.
    ``log_odds`` holds each node's prior log odds of branching left, based on token counts.
    """

    entries: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> SoftmaxTree:
        """Build a Huffman tree from counts, smoothed so unseen tokens have non-zero probability."""
        size = len(counts)
        heap = sorted(zip((counts + _SMOOTHING).tolist(), range(size)))
        entries = np.full(2 * size - 1, -1, np.int32)
        log_odds = np.zeros(size - 1, np.float32)
        for node in range(size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            entries[left], entries[right] = 2 * node, 2 * node + 1
            log_odds[node] = np.log(left_count / right_count)
            heapq.heappush(heap, (left_count + right_count, size + node))
        return cls(entries, log_odds)

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return len(self.log_odds) + 1

    def log_probability(
        self,
        states: np.ndarray,
        tokens: np.ndarray,
        weights: np.ndarray,
        biases: np.ndarray,
    ) -> np.ndarray:
        """Return the natural log probability of each token given its hidden state.

        All occurrences of a token share a path, so they are scored with a single matrix product.
        """
        paths, depths = self._paths
        order = np.argsort(tokens, kind="stable")
        tokens = tokens.take(order)
        starts = find_run_starts(tokens)
        depths, paths = depths[tokens[starts]], paths[tokens[starts]]
        nodes, is_right = np.divmod(paths[paths >= 0], 2)
        signs = (2 * is_right - 1).astype(weights.dtype)[:, None]
        weights, biases = signs * weights[nodes], signs * biases[nodes]
        path_slices = [
            slice(*bounds) for bounds in pairwise(lengths_to_offsets(depths).tolist())
        ]
        groups = list(zip(iter_run_slices(tokens), path_slices))

        def compute_negated_logits(run: slice, path: slice) -> np.ndarray:
            return weights[path].dot(states.take(order[run], axis=0).T) + biases[path]

        # Take one log of the product per token, falling back to logaddexp if the product overflows.
        losses = np.empty(len(tokens), states.dtype)
        with np.errstate(over="ignore"):
            for run, path in groups:
                odds = np.exp(compute_negated_logits(run, path))
                odds += 1
                np.multiply.reduce(odds, out=losses[run])
        np.log(losses, out=losses)
        for run, path in compress(
            groups, np.logical_or.reduceat(np.isinf(losses), starts)
        ):
            losses[run] = np.logaddexp(0, compute_negated_logits(run, path)).sum(axis=0)
        log_probs = np.empty_like(losses)
        log_probs[order] = -losses
        return log_probs

    def sample_choices(
        self, tokens: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one branch from each token's path and return it with the path length.

        The branch's loss times the path length is an unbiased estimate of the token's loss.
        """
        paths, depths = self._paths
        depths = depths.take(tokens)
        levels = (rng.random(tokens.shape) * depths).astype(np.intp)
        return paths.take(tokens * paths.shape[1] + levels), depths

    @cached_property
    def _paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's branches from leaf to root, padded with -1, and its path length."""
        levels = [self.entries[: self.size]]
        while (levels[-1] >= 0).any():
            levels.append(
                np.where(levels[-1] < 0, -1, self.entries[self.size + levels[-1] // 2])
            )
        paths = np.stack(levels, axis=1)
        return paths, (paths >= 0).sum(axis=1, dtype=np.int16)
