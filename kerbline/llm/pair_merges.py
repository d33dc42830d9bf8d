"""Vectorised byte-pair encoding (BPE) merges for batches of short words."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbline.llm.arrays import lengths_to_offsets, to_binary

# These options require more than plain rank-ordered merging.
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_NO_MERGE_RANK = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class BpeMerges:
    """A BPE merge table: token id ``pairs`` and their ``merged`` ids, indexed by rank.

    ``symbols`` maps characters to ids, and ``closing`` maps those ids to their end-of-word variants.
    """

    symbols: Mapping[str, int]
    closing: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, model: Mapping[str, Any]) -> BpeMerges | None:
        """Parse the ``model`` section of a tokenizer file. Return None if it is not plain BPE."""
        if model.get("type") != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            return None
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = {
            text: n
            for text, n in vocab.items()
            if len(text) == 1 and text + suffix in vocab
        }
        word_end_ids = np.zeros(max(symbols.values(), default=0) + 1, np.int32)
        word_end_ids[list(symbols.values())] = [
            vocab[text + suffix] for text in symbols
        ]
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        encoded_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in rules
        ]
        left, right, merged = np.array(encoded_rules, np.int32).reshape(-1, 3).T
        pairs = pd.Index(_pack_pair_keys(left, right))
        return cls(symbols, word_end_ids, pairs, merged) if pairs.is_unique else None

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray, dtype: np.dtype
    ) -> pa.Array:
        """Return each word's token ids as bytes, given the concatenated symbols of non-empty words.

        Words of equal length are processed as one matrix, longest first. Each row merges its
        lowest-rank pair, which shortens it by one, and is carried into the matrix for that length.
        """
        starts = lengths_to_offsets(lengths)
        encoded = []
        word_order = []
        words = np.empty(0, np.intp)
        rows = np.empty((0, lengths.max()), np.int32)
        ranks = np.empty(rows.shape, np.uint32)
        for length in range(lengths.max(), 0, -1):
            new_words = np.flatnonzero(lengths == length)
            new_rows, new_ranks = self._unmerged(
                symbols[starts[new_words, None] + np.arange(length)]
            )
            words = np.concatenate([words, new_words])
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, new_ranks])
            best_pos = np.arange(0, ranks.size, length) + ranks.argmin(axis=1)
            is_done = ranks.take(best_pos) == _NO_MERGE_RANK
            word_order.append(words[is_done])
            encoded.append(
                to_binary(
                    rows[is_done].astype(dtype), np.full(len(word_order[-1]), length)
                )
            )
            words, (rows, ranks) = words[~is_done], self._merge(
                rows, ranks, best_pos, ~is_done
            )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(word_order)))

    def _unmerged(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows with end-of-word ids applied, and the rank of each adjacent pair."""
        rows = symbols.astype(np.int32)
        ranks = np.full(symbols.shape, _NO_MERGE_RANK, np.uint32)
        rows[:, -1] = self.closing[rows[:, -1]]
        ranks[:, :-1] = self._ranks(rows[:, :-1], rows[:, 1:])
        return rows, ranks

    def _merge(
        self,
        rows: np.ndarray,
        ranks: np.ndarray,
        best_pos: np.ndarray,
        row_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter rows by ``row_mask`` and merge each row's pair at flat index ``best_pos``."""
        cells, length = best_pos[row_mask], rows.shape[1]
        cell_mask = np.repeat(row_mask, length)
        cell_mask[cells + 1] = False
        ids = rows.ravel()[cell_mask]
        ranks = ranks.ravel()[cell_mask]
        cells = np.arange(len(cells)) * (length - 1) + cells % length
        ids[cells] = merged = self.merged[ranks[cells]]
        ranks[cells - 1] = self._ranks(ids[cells - 1], merged)
        ranks[cells] = self._ranks(merged, ids.take(cells + 1, mode="wrap"))
        ranks = ranks.reshape(len(cells), length - 1)
        # A pair that starts in the last cell of a row would span two words.
        ranks[:, -1:] = _NO_MERGE_RANK
        return ids.reshape(ranks.shape), ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. A missing pair's -1 wraps to ``_NO_MERGE_RANK`` as uint32."""
        indices = self.pairs.get_indexer(_pack_pair_keys(left, right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
