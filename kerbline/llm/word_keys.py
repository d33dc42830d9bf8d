"""Fixed-width integer keys for short words, for vectorized vocabulary lookups in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import from_binary, concat_ranges, mix64, to_binary

KEY_BYTES = 24


def build_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key and key hash. Keys are padded with spaces, which words never contain.

    Keys are unique for words shorter than ``KEY_BYTES``.
    """
    padded = pc.binary_slice(
        pc.ascii_rpad(words, KEY_BYTES).cast(pa.binary()), 0, KEY_BYTES
    )
    keys = from_binary(padded, np.uint64)[0].reshape(-1, KEY_BYTES // 8)
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes = mix64(hashes + column)
    return keys, hashes


def keys_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compare two arrays of keys row by row."""
    return np.logical_and.reduce([a == b for a, b in zip(left.T, right.T)])


class WordCache:
    """A fixed-size, direct-mapped cache from short words to small numeric arrays.

    Each word hashes to a single slot, and inserting it evicts that slot's previous entry.
    """

    def __init__(self, n_slots: int, width: int, dtype: np.dtype) -> None:
        # Mark empty slots with 0xFF, which never occurs in valid UTF-8.
        self._keys = np.full((n_slots, KEY_BYTES), 0xFF, np.uint8).view(np.uint64)
        self._values = np.zeros((n_slots, width), dtype)
        self._lengths = np.zeros(n_slots, np.uint8)

    def get(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's cached values as bytes, and a boolean mask of cache misses."""
        keys, slots = self._locate(words)
        is_hit = keys_equal(self._keys.take(slots, axis=0), keys)
        lengths = self._lengths.take(slots) * is_hit
        values = self._values.take(
            concat_ranges(slots * self._values.shape[1], lengths)
        )
        return to_binary(values, lengths), ~is_hit

    def put(self, words: pa.Array, packed_values: pa.Array) -> None:
        """Cache each word's values, skipping entries whose word or values are too long."""
        keys, slots = self._locate(words)
        is_cacheable = pc.binary_length(words).to_numpy() < KEY_BYTES
        is_cacheable &= (
            pc.binary_length(packed_values).to_numpy() <= self._values[0].nbytes
        )
        slots, first_indices = np.unique(slots[is_cacheable], return_index=True)
        insert_indices = np.flatnonzero(is_cacheable)[first_indices]
        values, lengths = from_binary(
            packed_values.take(insert_indices), self._values.dtype
        )
        self._keys[slots], self._lengths[slots] = keys[insert_indices], lengths
        self._values.put(concat_ranges(slots * self._values.shape[1], lengths), values)

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, hashes = build_word_keys(words)
        return keys, (hashes % np.uint64(len(self._keys))).astype(np.intp)
