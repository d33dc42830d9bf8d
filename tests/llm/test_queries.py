"""Tests for the corpus queries and pipeline on sample data, against brute force and labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import numpy as np
import pytest

import corpus_pipeline
from kerbline.llm import queries, statements
from kerbline.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import table
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def fetch(folder):
    database = connect_duckdb(folder)
    return lambda statement: database.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(fetch):
    return dict(fetch("SELECT doc_id, text FROM documents ORDER BY doc_id"))


def hash_bucket(doc_id, n_buckets):
    return zlib.crc32(str(doc_id).encode()) % n_buckets


def test_jaccard_join(spark, folder, texts):
    actual = queries.jaccard_join(spark, folder).collect()
    assert {
        r.doc_id: (r.n_links, r.class_id) for r in actual
    } == brute_force.jaccard_clusters(texts)


def test_benchmark_contamination(spark, folder, fetch, texts):
    contamination = brute_force.contamination(
        list(texts.items()), fetch("FROM benchmark")
    )
    expected = [
        (
            *counts,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            bool(items),
        )
        for *counts, items in contamination
    ]

    actual_df = queries.benchmark_contamination(spark, folder)

    assert sorted(row[:6] for row in actual_df.collect()) == expected
    assert "Python" not in get_physical_plan(actual_df)


@pytest.mark.parametrize(
    ("query", "label", "threshold", "min_precision", "min_recall"),
    [
        (queries.quality_scores, "quality", 0.3, 0.99, 0.99),
        (queries.toxicity_scores, "toxic", 0.5, 0.95, 0.8),
    ],
)
def test_held_out_precision_and_recall(
    spark, data_root, query, label, threshold, min_precision, min_recall
):
    folder = str(data_root / "sf0.1")
    true_labels = dict(
        connect_duckdb(folder).sql(f"SELECT doc_id, {label} FROM labels").fetchall()
    )

    predictions = query(spark, folder).collect()

    assert all(row.held_out == (hash_bucket(row.doc_id, 5) == 0) for row in predictions)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in predictions
    )
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    )
    assert confusion[1, 1] >= min_precision * (confusion[1, 1] + confusion[0, 1])
    assert confusion[1, 1] >= min_recall * (confusion[1, 1] + confusion[1, 0]) > 0


def test_embedding_duplicates(spark, folder, fetch):
    actual = queries.embedding_duplicates(spark, folder).collect()
    expected = brute_force.cosine_clusters(fetch("FROM embeddings"))
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected


def test_mixture_packing(spark, folder, texts, tokenizer):
    token_ids = {
        n: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for n, text in texts.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()

    for chunk in (
        queries.mixture_packing(spark, folder)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (chunk.start, chunk.offset) == (
            doc_lengths[chunk.doc_id],
            sequence_lengths[chunk.sequence_id],
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        doc_lengths[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length

    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert set(list(sequence_lengths.values())[:-1]) == {4_096}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_round_trip, statements.ARCHIVED_PAYLOADS_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
    ],
    ids=["warc", "urls"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    expected = connect_duckdb(folder).sql(statement).to_arrow_table()
    assert_same_rows(query(spark, folder).toArrow(), expected)


def test_language_model_scores(spark, folder, texts):
    train_texts = [
        text for doc_id, text in texts.items() if hash_bucket(doc_id, 5) != 1
    ]

    actual = sorted(queries.language_model_scores(spark, folder).collect())

    assert [row[:2] for row in actual] == [
        (doc_id, hash_bucket(doc_id, 5) == 1) for doc_id in texts
    ]
    expected = brute_force.unigram_scores(train_texts, list(texts.values()))
    assert np.allclose([row[2:6] for row in actual], expected, rtol=1e-12)
    # A baseline using only subword frequencies scores about -2.5.
    assert -2 < fmean(row.score / row.n_subwords for row in actual if row.held_out) < 0


def test_language_predictions(spark, folder, fetch):
    true_labels = dict(fetch("SELECT doc_id, lang FROM documents"))

    predictions = queries.language_predictions(spark, folder).collect()

    assert {row.doc_id: row.held_out for row in predictions} == {
        n: hash_bucket(n, 3) == 1 for n in true_labels
    }
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.99
    )


def test_pipeline_packs_only_clean_documents(spark, folder, fetch, texts):
    contamination = brute_force.contamination(
        list(texts.items()), fetch("FROM benchmark")
    )
    contaminated_ids = {doc_id for doc_id, _, n_hit, _ in contamination if n_hit}
    singleton_ids = {
        n
        for n, (n_links, _) in brute_force.jaccard_clusters(texts).items()
        if not n_links
    }
    labels = {doc_id: tuple(doc_labels) for doc_id, *doc_labels in fetch("FROM labels")}

    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    }

    packed_clusters = brute_force.jaccard_clusters(
        {doc_id: texts[doc_id] for doc_id in packed_ids}
    )
    assert not packed_ids & contaminated_ids and not any(
        n_links for n_links, _ in packed_clusters.values()
    )
    assert (
        fmean(
            n in packed_ids
            for n in singleton_ids - contaminated_ids
            if labels.get(n) == (1, 0)
        )
        > 0.98
    )
    assert (
        fmean(
            n in packed_ids for n, doc_labels in labels.items() if doc_labels != (1, 0)
        )
        < 0.1
    )


def test_all_stages_handle_edge_cases_and_empty_tables(spark, folder, fetch):
    [(text,), (other_text,)] = fetch(
        "SELECT text FROM documents JOIN labels USING (doc_id) "
        "WHERE quality = 1 AND toxic = 0 AND n_chars > 2000 ORDER BY doc_id LIMIT 2"
    )
    edge_cases = [
        (1, text),
        (1, text),
        (2, text),
        (None, other_text),
        (3, None),
        (4, ""),
        (5, text * 400),
    ]

    def run_all_stages(rows):
        df = input_df = table(spark, rows, DOCUMENTS_SCHEMA)
        for _, stage in corpus_pipeline.STAGES:
            assert df.columns == input_df.columns
            df = materialize(stage(spark, df, folder))
        return Counter(chunk.doc_id for chunk in df.filter("start = 0").collect())

    with ThreadPoolExecutor(2) as pool:
        doc_counts, empty_input_counts = pool.map(run_all_stages, [edge_cases, []])

    assert (doc_counts[1], doc_counts[2], doc_counts[None], doc_counts[5]) == (
        1,
        0,
        1,
        0,
    )
    assert not empty_input_counts
