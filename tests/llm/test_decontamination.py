"""Tests for benchmark decontamination, checked against a sliding-window reference."""

from __future__ import annotations

from collections import Counter

import pytest

from kerbline.llm.decontamination import drop_contaminated, find_contamination
from kerbline.llm.phrase_index import PhraseIndex
from tests.llm import brute_force
from tests.llm.samples import generate_prose, table, texts, words

ITEM_SCHEMA = "item_id long, text string"
ITEM = words(1, 25)


def test_contamination_matches_brute_force(spark):
    item_text = " ".join(ITEM)
    benchmark = [
        (9, item_text),
        (9, item_text),
        (10, " ".join(ITEM[10:] + words(2, 4))),
        (11, "Short É one"),
    ]
    benchmark += [
        (12, None),
        (13, "?!"),
        (14, "la " * 12),
        (None, "nameless item"),
        (15, "solo"),
    ]
    documents = [
        (1, f"{generate_prose(1, 60)} {item_text.upper()}"),
        (2, ", ".join(ITEM[:10])),
    ]
    documents += [
        (3, " ".join(ITEM[:9])),
        (4, f"{generate_prose(2, 50_000)} {item_text} {item_text}"),
    ]
    documents += [
        (5, "short É-one; short é one"),
        (6, "la " * 500),
        (7, "la " * 9),
        (8, None),
    ]
    documents += [
        (9, ""),
        (None, "a nameless item solo"),
        (2, ", ".join(ITEM[:10])),
        (2, "other"),
    ]

    result = find_contamination(
        texts(spark, documents), table(spark, benchmark, ITEM_SCHEMA)
    ).per_document()

    rows = result.collect()
    summary = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in rows)
    assert summary == brute_force.contamination(documents, benchmark)
    assert all(row.contaminated == (row.n_hit > 0) for row in rows)


def test_proximity_search_tolerates_inserted_and_swapped_words(spark):
    ngram = ITEM[:10]
    variants = [
        ["before", *ngram],
        ngram[:5] + ["very", "much"] + ngram[5:],
        ngram[:3] + [ngram[4], ngram[3]] + ngram[5:],
        ngram[:5] + ["far"] * 3 + ngram[5:],
        ngram[:5] + ["replaced"] + ngram[6:],
    ]
    documents = texts(spark, enumerate(map(" ".join, variants)))

    contamination = find_contamination(
        documents, table(spark, [(7, " ".join(ngram))], ITEM_SCHEMA)
    )

    spans = sorted(contamination.spans().collect())
    assert spans[0] == (0, 7, 1, 10, True)
    assert [(span.doc_id, span.exact) for span in spans[1:]] == [(1, False), (2, False)]
    near_item_ids = [
        row.near_item_ids for row in sorted(contamination.per_document().collect())
    ]
    assert near_item_ids == [[], ["7"], ["7"], [], []]


def test_full_index_supports_arbitrary_phrase_queries(spark):
    index = PhraseIndex.build(texts(spark, [(1, "To be, or not to be")]))
    matches = index.find(
        table(spark, [(0, ["to", "be"])], "phrase long, words array<string>")
    )
    assert sorted(row.start for row in matches.collect()) == [0, 4]


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    item_text = " ".join(ITEM)
    documents = texts(
        spark,
        [(1, item_text), (1, "clean"), (None, item_text), (None, "clean"), (2, None)],
    )

    result = drop_contaminated(documents, table(spark, [(1, item_text)], ITEM_SCHEMA))

    assert result.columns == documents.columns
    assert {row[:2] for row in result.collect()} == {
        (1, "clean"),
        (None, "clean"),
        (2, None),
    }


@pytest.mark.parametrize(
    ("documents", "benchmark"), [([], [(1, "a b")]), ([(1, "a b")], [])]
)
def test_empty_tables(spark, documents, benchmark):
    result = find_contamination(
        texts(spark, documents), table(spark, benchmark, ITEM_SCHEMA)
    ).per_document()
    assert result.collect() == [(1, 2, 0, False, [], [])] * len(documents)
