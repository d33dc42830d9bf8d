"""Shared text utilities: size-bounded slicing, word splitting and ASCII lowercasing."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.arrays import iter_run_slices
from kerbline.shipping import ship_library

SLICE_BYTES = 1 << 20

# Fixed overhead added to each row's size, which caps a default slice at 2,048 rows.
_ROW_BYTES = 512


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs: convert nulls to empty strings and replace invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``max_bytes`` plus one row.

    Intermediate arrays are many times larger than the input text, so they are built per slice
    rather than per Arrow batch. Individual texts are never split.
    """
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_slices_by_size(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows with the given byte sizes into slices of at most ``max_bytes`` plus one row."""
    return iter_run_slices(np.cumsum(sizes.astype(np.int64) + _ROW_BYTES) // max_bytes)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Sanitize a text column and apply a vectorized function to each slice in an Arrow UDF."""
    ship_library(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order, dictionary-encoded as ``ids`` into ``vocabulary``.

    ``rows`` holds the source row index of each word, and ``counts`` the word count of each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        encoded = word_lists.flatten().dictionary_encode()
        rows = np.repeat(np.arange(len(texts)), counts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            rows,
            counts,
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        return np.bincount(self.rows, weights[self.ids], len(self.counts))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash strings to uint64 values that are stable across processes."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)
