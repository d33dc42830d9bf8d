"""Tests for round-tripping variable-length rows between NumPy and Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.arrays import from_binary, to_binary
from kerbline.llm.texts import iter_slices
from kerbline.llm.word_keys import WordCache


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_sliced_binary_column_round_trips(kind):
    lengths = np.arange(200) % 7 * 100
    values = np.arange(lengths.sum(), dtype=np.uint16)
    column = to_binary(values, lengths).cast(kind)

    chunks = [
        from_binary(column[row_slice], np.uint16)
        for row_slice in iter_slices(column, 20_000)
    ]

    assert len(chunks) > 5
    assert np.array_equal(np.concatenate([chunk[0] for chunk in chunks]), values)
    assert np.array_equal(np.concatenate([chunk[1] for chunk in chunks]), lengths)


@pytest.mark.parametrize("slots", [1, 1_000])
def test_word_cache_may_miss_but_never_returns_wrong_values(slots):
    words = pa.array(
        ["a", "a\0", "é" * 11, "x" * 23, "x" * 24, "x" * 25, "many numbers"]
    )
    values = to_binary(np.arange(11, dtype=np.uint16), np.array([1, 2, 0, 2, 1, 2, 3]))
    cache = WordCache(slots, 2, np.uint16)

    cache.put(words, values)
    cached, is_miss = cache.get(words)

    assert cached.filter(~is_miss) == values.filter(~is_miss)
    assert (~is_miss).sum() == min(slots, 4)
