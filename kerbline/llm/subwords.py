"""Encode texts as subword token ids using a public ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbline.llm.arrays import from_binary, lengths_to_offsets, to_binary
from kerbline.llm.pair_merges import BpeMerges
from kerbline.llm.texts import WordBatch
from kerbline.llm.word_keys import WordCache

_MAX_CACHED_WORDS = 1_500_000
_CACHED_IDS_PER_WORD = 8
# The Latin, Greek and Cyrillic letters come before this code point.
_ALPHABET_CODE_POINT_LIMIT = 0x530
# Batched BPE merging is quadratic in word length, so longer words fall back to the tokenizer.
_MAX_PLAIN_BYTES = 32
_PROBE_TEXT = " One two\tthree,\n\n4 56  it's é\r\n"


@dataclass(frozen=True)
class SubwordTokenizer:
    """A tokenizer stored as its JSON ``definition``, which is serialized with Spark tasks.

    If the tokenizer discards whitespace (``by_word``), a text's token ids are the concatenated ids
    of its words. Each worker then caches the ids per word, which is several times faster.
    """

    definition: str = field(repr=False)
    size: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str | Path) -> SubwordTokenizer:
        """Load a tokenizer from a file, which only needs to exist on the driver."""
        definition = Path(path).read_text("utf-8")
        tokenizer = _get_encoder(definition).tokenizer
        text_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        return cls(
            definition, tokenizer.get_vocab_size(), text_ids == sum(ids_per_word, [])
        )

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype that fits every token id plus one extra id."""
        return _choose_id_dtype(self.size)

    def encode(
        self, texts: pa.Array, words: WordBatch | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, without special tokens, and the token count per text.

        Pass ``words`` if the texts have already been split, to avoid splitting them again.
        """
        encoder = _get_encoder(self.definition)
        if not self.by_word:
            return from_binary(encoder.texts(texts), self.dtype)
        words = words or WordBatch.of(texts)
        return _expand_to_token_ids(
            encoder.words(words.vocabulary), words.ids, words.counts, self.dtype
        )


class _Encoder:
    """A tokenizer with a per-word cache of token ids, packed as bytes.

    For words made of plain letters, normalization and pre-tokenization reduce to a per-character
    mapping, so these words take a fast path that applies the BPE merges in batches. The tokenizer
    is probed to find which letters are plain and which trailing punctuation it splits off.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merges = BpeMerges.of(json.loads(definition)["model"])
        self._dtype = _choose_id_dtype(self.tokenizer.get_vocab_size())
        self._cache = WordCache(_MAX_CACHED_WORDS, _CACHED_IDS_PER_WORD, self._dtype)
        char_symbols = [
            self._symbols_of(chr(code_point))
            for code_point in range(_ALPHABET_CODE_POINT_LIMIT)
        ]
        self._spellings = self._as_bytes(char_symbols)
        letters = "".join(
            chr(code_point)
            for code_point, symbols in enumerate(char_symbols)
            if symbols
        )
        punctuation = "".join(
            char
            for char in string.punctuation
            if self._pieces(f"a{char}") == ["a", char]
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        use_fast_path = (
            letters
            and punctuation
            and not any(token.content[0] in letters for token in added_tokens)
        )
        self._letters, self._marks = letters, punctuation
        self._plain = (
            f"^[{letters}]+[{re.escape(punctuation)}]*$" if use_fast_path else "^$"
        )

    def texts(self, texts: pa.Array) -> pa.Array:
        """Encode texts with the full tokenizer pipeline."""
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return self._as_bytes(encoding.ids for encoding in encodings)

    def words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, using cached token ids where available."""
        ids, is_cache_miss = self._cache.get(words)
        if not is_cache_miss.any():
            return ids
        uncached = words.filter(is_cache_miss)
        is_short = pc.less_equal(pc.binary_length(uncached), _MAX_PLAIN_BYTES)
        is_plain = pc.and_(pc.match_substring_regex(uncached, self._plain), is_short)
        is_unpunctuated = pc.equal(pc.ascii_rtrim(uncached, self._marks), uncached)
        new_ids = pa.nulls(len(uncached), pa.binary())
        for mask, encode in (
            (pc.invert(is_plain), self.texts),
            (pc.and_(is_plain, is_unpunctuated), self._bare_words),
            (pc.and_not(is_plain, is_unpunctuated), self._marked_words),
        ):
            if len(subset := uncached.filter(mask)):
                self._cache.put(subset, encoded := encode(subset))
                new_ids = pc.replace_with_mask(new_ids, mask, encoded)
        return pc.replace_with_mask(ids, is_cache_miss, new_ids)

    def _bare_words(self, words: pa.Array) -> pa.Array:
        letters = from_binary(words, np.uint8)[0].tobytes().decode()
        code_points = np.frombuffer(letters.encode("utf-32-le"), "<u4")
        ids_and_lengths = _expand_to_token_ids(
            self._spellings, code_points, pc.utf8_length(words).to_numpy(), self._dtype
        )
        return self._merges.encode(*ids_and_lengths, self._dtype)

    def _marked_words(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_rtrim(words, self._marks)
        punctuation = pc.utf8_ltrim(words, self._letters)
        parts = (part.dictionary_encode() for part in (letters, punctuation))
        encoded = (self.words(part.dictionary).take(part.indices) for part in parts)
        return pc.binary_join_element_wise(*encoded, b"")

    def _as_bytes(self, rows: Iterable[list[int]]) -> pa.Array:
        ids, lengths = [], []
        for row in rows:
            ids += row
            lengths.append(len(row))
        return to_binary(np.array(ids, self._dtype), np.array(lengths, np.int64))

    def _symbols_of(self, letter: str) -> list[int]:
        """Return the BPE symbol ids of a plain letter, or an empty list for other characters."""
        if self._merges is None or not letter.isalpha():
            return []
        pre_tokens = self._pieces(letter)
        if len(pre_tokens) != 1 or self._pieces(f"a{letter}a") != [
            f"a{pre_tokens[0]}a"
        ]:
            return []
        symbols = [self._merges.symbols.get(char) for char in pre_tokens[0]]
        return [] if None in symbols else symbols

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [text]
            if pre_tokenizer is None
            else [p for p, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the encoder for ``definition``, caching one instance per process."""
    return _Encoder(definition)


def _expand_to_token_ids(
    token_lookup: pa.Array,
    indices: np.ndarray,
    row_lengths: np.ndarray,
    dtype: np.dtype,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand flattened rows of ``indices`` into flattened token ids and a token count per row."""
    ids, item_lengths = from_binary(token_lookup.take(indices), dtype)
    return ids, np.diff(
        lengths_to_offsets(item_lengths)[lengths_to_offsets(row_lengths)]
    )


def _choose_id_dtype(vocab_size: int) -> np.dtype:
    return np.dtype(np.uint16 if vocab_size < 1 << 16 else np.uint32)
