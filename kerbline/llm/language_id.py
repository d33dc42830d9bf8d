"""Language identification using rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams of one to three characters. Each text is assigned the
language whose profile has the smallest out-of-place distance from its own (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import count_values, lengths_to_offsets
from kerbline.llm.texts import map_texts, sanitize_text, iter_slices
from kerbline.shipping import ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_CODE_POINT_BITS = 21
# Number of characters per block when counting n-grams in very long texts.
_BLOCK_SIZE = 1 << 20


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group. Returns group ids, n-grams and counts, sorted by group and n-gram.

    Words are runs of letters and marks, lowercased and padded with a space on each side. Each
    n-gram's code points are packed into one integer that preserves lexicographic order.
    """
    padded = (
        "".join(f" {text} " for text in texts.to_numpy(zero_copy_only=False)) + "  "
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    char_groups = np.repeat(
        group_ids.astype(np.int32), pc.utf8_length(texts).to_numpy() + 2
    )
    symbol_lookup = np.zeros(code_points.max() + 1, np.int64)
    symbol_lookup[code_points] = 1
    seen = np.flatnonzero(symbol_lookup)
    # Symbol 0 pads n-grams shorter than three characters, and symbol 1 is the space.
    alphabet, symbols = np.unique(
        [0, *map(_normalize_code_point, seen.tolist())], return_inverse=True
    )
    symbol_lookup[seen], radix = symbols[1:], len(alphabet)

    blocks = [
        _count_block_ngrams(
            symbol_lookup[code_points[n : n + _BLOCK_SIZE + 2]],
            char_groups[n : n + _BLOCK_SIZE],
            radix,
        )
        for n in range(0, len(char_groups), _BLOCK_SIZE)
    ]
    keys, counts = np.hstack(blocks)
    if len(blocks) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    ngrams = np.zeros(len(keys), np.int64)
    for position in range(3):
        keys, symbol = np.divmod(keys, radix)
        ngrams |= alphabet[symbol] << (_CODE_POINT_BITS * position)
    return keys, ngrams, counts


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` of the most frequent n-grams per language, in descending frequency order."""

    profiles: dict[str, np.ndarray]
    size: int

    def identify(self, text: Column) -> Column:
        """Return a struct of the nearest ``lang`` and a ``score`` from 0 to 1 for each full text.

        The score is one minus the ratio of the out-of-place distance to its maximum. Ties are
        broken by language name. Texts that are null or contain no letters get ``und`` with score
        0, as do all texts when there are no profiles.
        """
        return map_texts(text, self.nearest, "lang string, score double")

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return the best-matching language and its score for each text."""
        rows, ngrams, counts = count_ngrams(texts, np.arange(len(texts)))
        by_frequency = np.argsort(
            rows * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        sizes = np.bincount(rows, minlength=len(texts))
        ranks = np.arange(len(rows)) - lengths_to_offsets(sizes)[rows]
        in_profile = ranks < self.size
        rows, ranks = rows[in_profile], ranks[in_profile]
        codes, unique_ngrams = pd.factorize(ngrams[by_frequency[in_profile]])

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        max_distance = np.clip(sizes, 1, self.size) * self.size
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.full(len(texts), -1.0)
        for lang, profile in sorted(self.profiles.items()):
            lang_ranks = pd.Index(profile).get_indexer(unique_ngrams)[codes]
            out_of_place = np.where(
                lang_ranks < 0, self.size, np.abs(lang_ranks - ranks)
            )
            similarity = 1 - np.bincount(rows, out_of_place, len(texts)) / max_distance
            is_better = has_letter & (similarity > scores)
            langs[is_better], scores[is_better] = lang, similarity[is_better]
        fields = [pa.array(langs, pa.string()), np.maximum(scores, 0)]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])


def fit_profiles(documents: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams in ``text`` for each non-null ``lang``.

    Frequency ties are broken lexicographically. Duplicate rows are all counted, null text is
    treated as empty, and a language with no letters gets no profile. Other columns are ignored.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                langs = batch["lang"][chunk].dictionary_encode()
                lang_ids = langs.indices.to_numpy().astype(np.int64)
                lang_ids, ngrams, counts = count_ngrams(batch["text"][chunk], lang_ids)
                columns = {
                    "lang": langs.dictionary.take(lang_ids),
                    "gram": ngrams,
                    "count": counts,
                }
                yield pa.record_batch(columns)

    ship_library(documents.sparkSession)
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    ranked = (
        documents.select(
            F.col("lang").cast("string"), sanitize_text("text").alias("text")
        )
        .dropna(subset="lang")
        .mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles({lang: np.array(ngrams) for lang, ngrams in ranked}, size)


def _count_block_ngrams(
    symbols: np.ndarray, group_ids: np.ndarray, radix: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams per group in one block. The last two symbols are only used as lookahead."""
    is_letter = symbols > 1
    unigrams = (group_ids.astype(np.int64) * radix + symbols[:-2]) * radix**2
    bigrams = unigrams + symbols[1:-1] * radix
    trigrams = bigrams + symbols[2:]
    keys = [
        unigrams[is_letter[:-2]],
        bigrams[is_letter[:-2] | is_letter[1:-1]],
        trigrams[is_letter[1:-1]],
    ]
    return count_values(np.concatenate(keys))


def _normalize_code_point(point: int) -> int:
    """Lowercase a letter or mark, and map any other code point to a space."""
    character = chr(point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
