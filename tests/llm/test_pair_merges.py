"""Tests that vectorized BPE merging produces the same token IDs as the reference tokenizer."""

from __future__ import annotations

import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from kerbline.llm.pair_merges import BpeMerges
from kerbline.llm.subwords import SubwordTokenizer

# Synthetic merge rules: some overlap, and one outranks the rule that produces its input.
MERGE_RULES = [
    ("aa", "b"),
    ("a", "a"),
    ("b", "a$"),
    ("a", "b"),
    ("aa", "aa"),
    ("b", "b$"),
    ("ab", "a$"),
]
TOKENS = ["a", "b", "a$", "b$", *map("".join, MERGE_RULES)]
VOCABULARY = {token: token_id for token_id, token in enumerate(TOKENS)}


def encode_texts(subwords, texts):
    ids, lengths = subwords.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])]


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=12), min_size=1))
def test_merges_pairs_by_rank_then_left_to_right(words):
    tokenizer = Tokenizer(models.BPE(VOCABULARY, MERGE_RULES, end_of_word_suffix="$"))
    merges = BpeMerges.of(json.loads(tokenizer.to_str())["model"])
    symbols = np.array([merges.symbols[letter] for letter in "".join(words)])

    actual = merges.encode(symbols, np.array(list(map(len, words))), np.dtype(np.uint8))

    assert list(map(list, actual.to_pylist())) == [
        tokenizer.encode(word).ids for word in words
    ]


@pytest.mark.parametrize(
    "letters",
    ["ha", "etaoinsr", string.ascii_letters + ".,'7", "aeéüßñçİ", "αβΣςоПривет"],
)
def test_variable_length_words_match_reference_tokenizer(subwords, tokenizer, letters):
    rng = random.Random(0)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3_000)]
    expected = tokenizer.encode_batch(words, add_special_tokens=False)

    assert encode_texts(subwords, words) == [encoding.ids for encoding in expected]


@pytest.mark.parametrize(
    "model",
    [
        models.WordLevel(VOCABULARY, unk_token="a"),
        models.BPE(VOCABULARY, MERGE_RULES, end_of_word_suffix="$", ignore_merges=True),
    ],
    ids=["whole words", "whole words before merges"],
)
def test_unsupported_models_fall_back_to_tokenizer(tmp_path, model):
    tokenizer, text = Tokenizer(model), "aab ab baa b"
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    actual = encode_texts(
        SubwordTokenizer.from_file(tmp_path / "tokenizer.json"), [text]
    )

    assert actual == [tokenizer.encode(text).ids]
