"""Pack documents into fixed-length training sequences that each match a target source mixture.

Each source is a queue of its documents' tokens, with documents in pseudo-random order. Deficit
round-robin interleaves the queues into one stream, which is split into sequences. A document's
stream position depends only on its token offset in its queue, so documents are placed in parallel
and the result is independent of partitioning. Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import from_binary, to_binary
from kerbline.llm.round_robin import RoundRobinSchedule
from kerbline.llm.subwords import SubwordTokenizer
from kerbline.llm.texts import map_texts, iter_slices
from kerbline.scratch import IterationStore

_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_LANE_TOKENS = 1 << 17
_MAX_LANE_BITS = 20
_ENCODING_BATCH_BYTES = 4 << 20
_PLACEMENT_BATCH_BYTES = 8 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer: SubwordTokenizer,
    eos_id: int,
    window: int = 4_096,
    targets: Mapping[str, float] | None = None,
    packet: int = 16,
    max_queues: int = 128,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split the result into sequence pieces.

    Each piece has ``doc_id``, ``source``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian uint32).

    ``targets`` maps sources to their fraction of each sequence; unlisted sources share the rest. By
    default the ``max_queues`` largest sources get their fraction of the corpus. Tokens are scheduled
    in whole packets of size ``packet``. When a source is exhausted, the others scale up in proportion.

    Null text is treated as empty and a null ``source`` as unlisted. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    if not 0 < packet <= window or not 0 <= eos_id <= tokenizer.size:
        raise ValueError("packet must fit the window, and end_id the vocabulary")
    if targets and (min(targets.values()) < 0 or sum(targets.values()) > 1 + 1e-9):
        raise ValueError("targets must not be negative or add up to more than 1")

    def encode(texts: pa.Array) -> pa.Array:
        ids, lengths = tokenizer.encode(texts)
        return to_binary(np.insert(ids, np.cumsum(lengths), eos_id), lengths + 1)

    encoded = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64("doc_id", "source", "text").alias("order"),
        map_texts(F.col("text"), encode, "binary", _ENCODING_BATCH_BYTES).alias("ids"),
    ).withColumn("tokens", F.expr(f"length(ids) div {tokenizer.dtype.itemsize}"))
    encoded = IterationStore(documents.sparkSession, "tokens").save(encoded)

    # Sources without a dedicated queue share queue 0.
    sources = sorted(
        _get_largest_sources(encoded, max_queues) if targets is None else targets
    )
    queue = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    queued = encoded.withColumn("queue", F.coalesce(queue, F.lit(0)).cast("int"))
    sizes = dict(queued.groupBy("queue").sum("tokens").collect())
    totals = shares = np.array(
        [sizes.get(queue_id, 0) for queue_id in range(len(sources) + 1)]
    )
    if targets is not None:
        shares = np.array(
            [max(1 - sum(targets.values()), 0), *map(targets.get, sources)]
        )
    schedule = RoundRobinSchedule.plan(totals, shares, window, packet)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["ids"], _PLACEMENT_BATCH_BYTES):
                yield _pieces(batch[chunk], schedule, window, tokenizer.dtype)

    return _with_queue_positions(queued, totals).mapInArrow(
        pack_batches, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4_096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``tokens`` and padded ``ids``.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    n_tokens = F.sum("length")
    n_pad = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), n_pad)
    )
    concatenated = F.aggregate(
        sorted_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("tokens"), F.concat(concatenated, padding).alias("ids")
    )


def _get_largest_sources(encoded: DataFrame, limit: int) -> list[str]:
    sizes = (
        encoded.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
    )
    return [row.source for row in sizes.orderBy(F.desc("tokens"), "source").take(limit)]


def _with_queue_positions(queued: DataFrame, totals: np.ndarray) -> DataFrame:
    """Add ``position``, the token offset of each document within its queue.

    Queues are bucketed into lanes by the leading bits of ``order``, so no task gets a whole source.
    """
    lane_bits = [int(total // _LANE_TOKENS).bit_length() for total in totals]
    shift = F.lit((64 - np.clip(lane_bits, 1, _MAX_LANE_BITS)).tolist())[F.col("queue")]
    bucketed = queued.withColumn(
        "lane", F.call_function("shiftright", F.col("order"), shift)
    )

    def with_token_offset(
        df: DataFrame, name: str, keys: list[str], order: list[str]
    ) -> DataFrame:
        frame = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(name, F.sum("tokens").over(frame) - F.col("tokens"))

    lanes = bucketed.groupBy("queue", "lane").agg(F.sum("tokens").alias("tokens"))
    lanes = with_token_offset(lanes, "lane_start", ["queue"], ["lane"]).drop("tokens")
    joined = bucketed.join(lanes.hint("merge"), ["queue", "lane"])
    return with_token_offset(
        joined, "in_lane", ["queue", "lane"], ["order", "doc_id"]
    ).selectExpr("doc_id", "source", "queue", "lane_start + in_lane AS position", "ids")


def _pieces(
    documents: pa.RecordBatch,
    schedule: RoundRobinSchedule,
    window: int,
    dtype: np.dtype,
) -> pa.RecordBatch:
    """Split a batch of documents into pieces at round-robin turn and sequence boundaries."""
    ids, n_tokens = from_binary(documents["ids"], dtype)
    queues = documents["queue"].to_numpy()
    positions = documents["position"].to_numpy()
    splits = []
    rows = np.arange(len(n_tokens))
    starts = np.zeros(len(n_tokens), np.int64)
    while len(rows):
        stream_pos, turn_remaining = schedule.locate(
            queues[rows], positions[rows] + starts
        )
        lengths = np.min(
            [n_tokens[rows] - starts, turn_remaining, window - stream_pos % window],
            axis=0,
        )
        splits.append(np.stack([rows, starts, lengths, stream_pos]))
        unfinished = starts + lengths < n_tokens[rows]
        rows = rows[unfinished]
        starts = (starts + lengths)[unfinished]
    pieces = np.hstack(splits)
    rows, starts, lengths, stream_pos = pieces[:, np.argsort(pieces[0], kind="stable")]
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(rows),
            "source": documents["source"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": n_tokens[rows],
            "sequence_id": stream_pos // window,
            "offset": stream_pos % window,
            "ids": to_binary(ids.astype(_TOKEN_ID_DTYPE), lengths),
        }
    )
