"""Word shingling and shingle-set Jaccard similarity for small batches of texts.

A shingle is ``width`` consecutive words. A shorter, non-empty text forms a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import (
    count_values,
    lengths_to_offsets,
    concat_ranges,
    iter_run_slices,
    mix64,
)
from kerbline.llm.texts import WordBatch, hash_strings

_MATRIX_CELLS = 1 << 22


def hash_shingles(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, which are stable across tasks, and the shingle count per text."""
    counts = _count_shingles(words, width)
    hashes = np.zeros(counts.sum(), np.uint64)
    for word_hashes in _iter_shingle_slots(
        words, hash_strings(words.vocabulary)[words.ids], width
    ):
        hashes = mix64(hashes + word_hashes)
    return hashes, counts


def build_shingle_sets(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle id) pairs, sorted by shingle id.

    Ids are not hashes and cannot collide: shingles share an id only if their words are identical.
    """
    counts = _count_shingles(words, width)
    shingle_ids = np.zeros(counts.sum(), np.int64)
    radix, bound = len(words.vocabulary) + 1, 1
    for word_ids in _iter_shingle_slots(words, words.ids + 1, width):
        if bound * radix >= 1 << 63:
            shingle_ids, bound = pd.factorize(shingle_ids)[0], len(shingle_ids)
        shingle_ids = shingle_ids * radix + word_ids
        bound = bound * radix
    rows = np.repeat(np.arange(len(counts)), counts)
    pairs, _ = count_values(pd.factorize(shingle_ids)[0] * len(counts) + rows)
    return pairs % len(counts), pairs // len(counts)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Exact Jaccard similarity between the shingle sets of texts, with A-Z lower-cased."""

    threshold: float
    width: int

    @property
    def tight(self) -> float:
        """Similarity at half the allowed distance; two such hops match by the triangle inequality."""
        return (1 + self.threshold) / 2

    def between(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Compute pairwise similarities of left and right texts using binary matrix products."""
        words = WordBatch.of(pc.ascii_lower(pa.concat_arrays([left, right])))
        rows, shingles = build_shingle_sets(words, self.width)
        n_left, n_texts = len(left), len(words.counts)
        sizes = np.bincount(rows, minlength=n_texts)

        doc_freq = np.bincount(shingles)
        left_doc_freq = np.bincount(shingles, rows < n_left)
        is_shared = (left_doc_freq > 0) & (left_doc_freq < doc_freq)
        shared_mask = is_shared[shingles]
        rows = rows[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
        intersection = np.zeros((n_left, len(right)))
        for chunk in iter_run_slices(columns // max(_MATRIX_CELLS // n_texts, 1)):
            chunk_columns = columns[chunk] - columns[chunk.start]
            incidence = np.zeros((n_texts, chunk_columns[-1] + 1), np.float32)
            incidence[rows[chunk], chunk_columns] = 1
            intersection += incidence[:n_left] @ incidence[n_left:].T
        return intersection / np.maximum(
            sizes[:n_left, None] + sizes[n_left:] - intersection, 1
        )


def _count_shingles(words: WordBatch, width: int) -> np.ndarray:
    return np.maximum(words.counts - width + 1, words.counts > 0)


def _iter_shingle_slots(
    words: WordBatch, values: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield one array per word position, holding every shingle's value at that position.

    Texts shorter than ``width`` are zero-padded.
    """
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], words.counts)] = values
    starts = concat_ranges(offsets[:-1], _count_shingles(words, width))
    return (padded[slot:][starts] for slot in range(width))
