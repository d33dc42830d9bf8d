"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.jaccard_join import (
    LSHForest,
    cluster_by_jaccard,
    deduplicate_by_cluster,
)
from kerbline.llm.shingles import JaccardSimilarity
from tests.llm import brute_force
from tests.llm.samples import replace_random_words, texts, words


def test_link_counts_and_clusters_match_brute_force(spark):
    template = words(1, 200)
    long_doc = words(2, 60_000)
    passage = words(3, 70)
    sliding_source = words(4, 300)
    corpus = [template] * 25
    corpus += [
        replace_random_words(template, seed, seed % 6) for seed in range(100, 170)
    ]
    corpus += [long_doc, replace_random_words(long_doc, 5, 100), long_doc[:30_000]]
    corpus += [passage + words(seed, seed % 25) for seed in range(200, 250)]
    corpus += [sliding_source[start : start + 100] for start in range(0, 200, 8)]
    # Sharing 40 of 50 shingles is exactly at the threshold; 39 is just below it.
    corpus += [words(6, 54), words(6, 44), words(7, 54), words(7, 43)]
    edge_cases = [
        None,
        None,
        "",
        "",
        " \n\t",
        "Two words",
        " two\nWORDS ",
        "two",
        "É b",
        "é b",
        "a " * 9,
    ]
    rows = dict(
        enumerate([*map(" ".join, corpus), *edge_cases, "a " * 5, "a " * 4], start=-7)
    )

    actual = cluster_by_jaccard(texts(spark, rows.items()), block_nodes=9).collect()

    assert len(actual) == len(rows)
    assert {
        r.doc_id: (r.n_links, r.class_id) for r in actual
    } == brute_force.jaccard_clusters(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_handles_duplicate_and_null_ids(spark):
    text_a = " ".join(words(1, 30))
    text_b = " ".join(words(2, 30))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (3, text_b),
        (3, None),
    ]
    documents_df = texts(spark, rows)

    clusters_df = cluster_by_jaccard(documents_df)
    deduplicated_df = deduplicate_by_cluster(documents_df, clusters_df)

    assert sorted(clusters_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 3, 0, True),
    ]
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        [rows[0], *rows[4:]]
    )


def test_empty_table(spark):
    documents_df = texts(spark, [])
    assert (
        deduplicate_by_cluster(documents_df, cluster_by_jaccard(documents_df)).collect()
        == []
    )


def test_probe_recall_matches_theoretical_collision_probability():
    corpus = pa.array([" ".join(words(seed, 104)) for seed in range(1_500)])
    forest = LSHForest(trees=4)
    match_lengths = (
        forest.sign(corpus, JaccardSimilarity(0.8, 5)).field("reach").to_numpy()
    )
    for length in (2, 5, 8):
        assert np.mean(match_lengths >= length) == pytest.approx(
            1 - (1 - 0.8**length) ** 4, abs=0.04
        )


def test_prefix_is_shortened_until_measured_recall_meets_target():
    assert LSHForest().prefix_length({8: 10_000}, 0.8) == 6
    assert LSHForest().prefix_length({8: 10_000, 4: 5}, 0.8) == 4
    assert LSHForest().prefix_length({8: 10_000}, 0.95) == 8
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).prefix_length({}, 0.5)


def test_computes_signatures_for_blank_texts():
    assert len(LSHForest().sign(pa.array(["", " "]), JaccardSimilarity(0.8, 5))) == 2
