"""Tests for language identification by out-of-place distance between n-gram rank profiles."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.llm.language_id import fit_profiles
from tests.llm.samples import table, texts

SCHEMA = "lang string, text string"
SIZE = 60
TRAINING = {
    "de": "Die Straße führt über eine Brücke, und die Kinder schauen auf die Schiffe.",
    "en": "The weather was fine, and the children were watching the ships on the river.",
    "ru": "Погода была хорошая, и дети смотрели на корабли на реке.",
    "zh": "天气很好，孩子们在看河上的船。𠮷",
}


def ngram_ranks(text):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for size in (1, 2, 3):
            counts.update(
                f" {word} "[n : n + size] for n in range(len(word) + 3 - size)
            )
    del counts[" "]
    top_ngrams = sorted(counts, key=lambda gram: (-counts[gram], gram))[:SIZE]
    return {gram: rank for rank, gram in enumerate(top_ngrams)}


def profile_similarity(text, lang):
    text_ranks = ngram_ranks(text)
    lang_ranks = ngram_ranks(TRAINING[lang])
    distance = sum(
        abs(lang_ranks[gram] - text_ranks[gram]) if gram in lang_ranks else SIZE
        for gram in text_ranks
    )
    return 1 - distance / (len(text_ranks) * SIZE)


def predict_languages(spark, profiles, samples):
    predictions_df = texts(spark, enumerate(samples)).select(
        "doc_id", profiles.identify(F.col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_returns_nearest_profile_and_similarity(spark):
    rows = [*TRAINING.items(), (None, "ignored words"), ("en", None), ("digits", "123")]
    profiles = fit_profiles(table(spark, rows * 2, SCHEMA), SIZE)
    samples = {
        "Where were the others?": "en",
        "DIE BRÜCKE UND DIE SCHULE": "de",
        "Дети на реке": "ru",
        "河上的𠮷": "zh",
        "the weather " * 50 + "die Kinder schauen " * 100_000: "de",
    }

    actual = predict_languages(
        spark, profiles, [*samples, None, "", "12 + 3 = ?", "ωψ"]
    )

    assert actual[:-4] == [
        (lang, pytest.approx(profile_similarity(t, lang)))
        for t, lang in samples.items()
    ]
    assert actual[-4:] == [("und", 0), ("und", 0), ("und", 0), ("de", 0)]


def test_empty_tables(spark):
    profiles = fit_profiles(table(spark, [], SCHEMA))
    assert predict_languages(spark, profiles, ["words"]) == [("und", 0)]
    assert predict_languages(spark, profiles, []) == []
