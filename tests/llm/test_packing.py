"""Tests that sequence packing preserves all tokens, fills windows and follows mixture targets."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.packing import assemble_sequences, pack_documents
from kerbline.llm.round_robin import RoundRobinSchedule
from kerbline.llm.subwords import SubwordTokenizer
from tests.llm import brute_force
from tests.llm.samples import generate_prose, table

SCHEMA = "doc_id long, source string, text string"
QUEUES = st.lists(st.tuples(st.integers(0, 9_000), st.integers(1, 2)), max_size=3)
TRICKY_TEXT = st.text("aB's1.,<|é\u0301İßΣ \n\x1c\x85\xa0")
PLAIN_WORD = st.from_regex(r"[A-Za-zÀ-ԯ]{1,12}[.,'!)]{0,2}", fullmatch=True)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_chunks_reconstruct_all_documents_and_windows(spark, subwords, tokenizer):
    rows = [(n, f"source {min(n % 7, 4)}", generate_prose(n, 5 * n)) for n in range(60)]
    rows += [(60, "source 0", generate_prose(1, 120_000)), (61, None, None)]
    rows += [rows[9], (9, "source 3", "same id"), (None, None, "No id é<|endoftext|>")]
    documents_df = table(spark, rows, SCHEMA)

    packed_df = pack_documents(documents_df, subwords, 2, window=256, max_queues=3)

    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    rebuilt_docs = Counter()
    partial_docs = defaultdict(list)
    stream = []
    for chunk in chunks:
        key = chunk.doc_id, chunk.source
        assert (chunk.sequence_id, chunk.offset) == divmod(len(stream), 256)
        assert (
            chunk.start == len(partial_docs[key])
            and 0 < chunk.length <= 256 - chunk.offset
        )
        stream += decode_token_ids(chunk.ids)
        partial_docs[key] += decode_token_ids(chunk.ids)
        if chunk.start + chunk.length == chunk.doc_tokens:
            rebuilt_docs[key, tuple(partial_docs.pop(key))] += 1
    assert rebuilt_docs == Counter(
        (r[:2], (*tokenizer.encode(r[2] or "").ids, 2)) for r in rows
    )

    sequences = sorted(assemble_sequences(packed_df, 256, pad_id=7).collect())
    assert decode_token_ids(b"".join(row.ids for row in sequences)) == stream + [7] * (
        -len(stream) % 256
    )
    repacked_df = pack_documents(
        documents_df.repartition(7), subwords, 2, window=256, max_queues=3
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == chunks


def test_windows_match_mixture_targets_until_source_is_exhausted(spark, subwords):
    targets = {"books": 0.5, "web": 0.33}
    rows = [
        (n, ("books", "web", "web", "misc")[n % 4], generate_prose(n, 150))
        for n in range(200)
    ]

    packed_df = pack_documents(
        table(spark, rows, SCHEMA), subwords, 2, 512, targets, packet=4
    )

    chunks = packed_df.drop("ids").toPandas()
    token_counts = chunks.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    mixed_windows = token_counts[token_counts.books > 0][:-1]
    assert len(mixed_windows) > 40
    for source, share in (targets | {"misc": 0.17}).items():
        assert (mixed_windows[source] - 512 * share).abs().max() <= 8
        assert (mixed_windows[source] - 512 * share).cumsum().abs().max() <= 8


def test_empty_table(spark, subwords):
    assert pack_documents(table(spark, [], SCHEMA), subwords, 2).collect() == []


@given(QUEUES, st.integers(1, 500))
@settings(deadline=None, max_examples=60)
def test_closed_form_schedule_matches_deficit_round_robin(queues, packet_size):
    # Every sum of these shares divides the window size, so the quanta are integers.
    totals, shares = map(np.array, zip(*queues, (1_000, 1)))
    expected_order = np.array(
        brute_force.deficit_round_robin(totals, shares, 420, packet_size)
    )
    schedule = RoundRobinSchedule.plan(totals, shares, 420, packet_size)
    for queue, total in enumerate(totals):
        positions, _ = schedule.locate(np.full(total, queue), np.arange(total))
        assert np.array_equal(positions, np.flatnonzero(expected_order == queue))


def test_zero_weight_queue_is_scheduled_last():
    schedule = RoundRobinSchedule.plan(np.array([5, 20]), np.array([0.0, 1.0]), 8, 2)
    assert schedule.locate(np.array([0]), np.array([0]))[0] == [20]


@given(st.lists(st.text() | TRICKY_TEXT | PLAIN_WORD, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_cached_word_encoding_matches_reference_tokenizer(subwords, tokenizer, samples):
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in samples
    ]
    ids, lengths = subwords.encode(pa.array(samples))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts(tokenizer_dir):
    byte_tokenizer = SubwordTokenizer.from_file(tokenizer_dir / "byte_bpe_50k.json")
    assert not byte_tokenizer.by_word
    assert byte_tokenizer.encode(pa.array(["Hello world", ""]))[0].tolist() == [
        15496,
        995,
    ]
