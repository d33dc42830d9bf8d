"""Self-join of documents on the Jaccard similarity of their word shingles, using an LSH forest.

Each text gets one MinHash path per tree (Bawa, Condie and Ganesan, "LSH Forest", 2005). The sorted
paths act as a trie, since leaves with a common prefix are adjacent. The required prefix length
starts at the full depth and is reduced until the target recall is reached on the input corpus.
Candidates that share a prefix are verified exactly, so there are no false positives.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import count_values, from_binary, lengths_to_offsets, to_binary
from kerbline.llm.linking import (
    BLOCK_NODES,
    hash_content,
    collapse_exact_duplicates,
    cluster_by_similarity,
    join_node_rows,
)
from kerbline.llm.shingles import JaccardSimilarity, hash_shingles
from kerbline.llm.texts import WordBatch, map_texts, sanitize_text
from kerbline.scratch import IterationStore
from kerbline.toolkit.frames import find_large_groups
from kerbline.toolkit.joins import materialize_lookup

_LOG = logging.getLogger(__name__)
_DIGIT_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` MinHash prefix trees, each with ``depth`` levels.

    ``recall`` is the target for pairs at the threshold. False negatives are far rarer above it.
    """

    trees: int = 36
    depth: int = 8
    recall: float = 0.9999
    seed: int = 0

    def sign(self, texts: pa.Array, measure: JaccardSimilarity) -> pa.StructArray:
        """Compute each text's MinHash signature (``paths``) and probe match depth (``reach``).

        The probe, used to estimate recall, is a random subset of the text's shingles that just
        meets the threshold. ``reach`` is the longest prefix it shares with the text in any tree.
        """
        hashes, counts = hash_shingles(
            WordBatch.of(pc.ascii_lower(texts)), measure.width
        )
        rows = np.repeat(np.arange(len(texts)), counts)
        keys, _ = count_values(
            rows << 32 | (hashes >> np.uint64(32)).astype(np.int64) | 1
        )
        nonempty_rows, sizes = count_values(keys >> 32)
        probe_sizes = np.ceil(sizes * measure.threshold - 1e-9).astype(np.int64)

        # Reduce the probe and the remaining shingles separately to get both signatures in one pass.
        starts = lengths_to_offsets(sizes)[:-1]
        offsets = np.stack(
            [starts, starts + np.minimum(probe_sizes, sizes - 1)], axis=1
        ).ravel()
        minhashes = self._minima(keys.astype(np.uint32), offsets)
        probe_signature = minhashes[::2]
        full_signature = np.minimum(minhashes[::2], minhashes[1::2])

        paths = np.zeros((len(texts), self.trees, 1 + self.depth), _DIGIT_DTYPE)
        paths[:, :, 0] = np.arange(self.trees)
        paths[nonempty_rows, :, 1:] = full_signature >> 1
        match_depths = np.zeros(len(texts), np.int32)
        match_depths[nonempty_rows] = _common_prefix_length(
            probe_signature, full_signature
        ).max(axis=1, initial=0)
        lengths = np.full(len(texts), paths[0].size)
        return pa.StructArray.from_arrays(
            [to_binary(paths, lengths), match_depths], ["paths", "reach"]
        )

    def prefix_length(self, depth_counts: Mapping[int, int], threshold: float) -> int:
        """Return the longest prefix length that achieves the target recall.

        ``depth_counts`` maps each probe match depth to its number of texts. Measured recall can be
        high by chance on a small corpus, so the theoretical recall must also meet the target.
        """
        for length in range(self.depth, 0, -1):
            missed = sum(
                n_texts for depth, n_texts in depth_counts.items() if depth < length
            )
            measured = 1 - missed / max(sum(depth_counts.values()), 1)
            expected = 1 - (1 - threshold**length) ** self.trees
            _LOG.info(
                "prefix %d: recall %.6f measured, %.6f expected",
                length,
                measured,
                expected,
            )
            if min(measured, expected) >= self.recall:
                return length
        raise ValueError(
            f"{self.trees} trees cannot reach recall {self.recall} at {threshold}"
        )

    def subtrees(self, signatures: DataFrame, prefix_length: int) -> DataFrame:
        """Sort all paths and emit a bucket posting for each leaf that shares its prefix.

        The range-partitioned sort spreads a skewed subtree across tasks. The first and last leaf
        of each batch are always kept, because their neighbours may be in another batch.
        """
        path_bytes = (1 + self.depth) * _DIGIT_DTYPE.itemsize

        def drop_singletons(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = from_binary(batch["path"], _DIGIT_DTYPE)[0].reshape(
                    len(batch), -1
                )
                shares_prefix = np.r_[
                    True,
                    _common_prefix_length(paths[:-1], paths[1:]) > prefix_length,
                    True,
                ]
                yield batch.filter(shares_prefix[:-1] | shares_prefix[1:])

        path_starts = F.sequence(
            F.lit(1), F.lit(self.trees * path_bytes), F.lit(path_bytes)
        )
        leaves = signatures.withColumn("first", F.explode(path_starts)).select(
            "node", F.substring("paths", F.col("first"), path_bytes).alias("path")
        )
        prefix = F.substring("path", 1, (1 + prefix_length) * _DIGIT_DTYPE.itemsize)
        return (
            leaves.orderBy("path", "node")
            .mapInArrow(drop_singletons, leaves.schema)
            .select(
                "node",
                F.xxhash64(prefix).alias("bucket"),
                F.lit(True).alias("resident"),
            )
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each segment's MinHash values, permuting by multiplication with odd numbers."""
        n_permutations = self.trees * self.depth
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=n_permutations, dtype=np.uint32
        )
        minhashes = np.empty((n_permutations, len(offsets)), np.uint32)
        permuted = np.empty_like(shingles)
        for multiplier, row in zip(multipliers | 1, minhashes):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), offsets, out=row
            )
        return minhashes.T.reshape(len(offsets), self.trees, self.depth)


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_links`` (the number of other documents it matches),
    ``class_id`` (the minimum id in its connected component) and ``kept`` (true for that id). Text
    is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle is one shingle.

    Null, empty or blank ``text`` never matches. Rows with a null id are dropped, and rows with the
    same id are deduplicated to one text. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    measure = JaccardSimilarity(threshold, shingle_words)
    text = sanitize_text("text")
    contents = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.when(text.rlike(r"\S"), hash_content(text)).alias("digest"),
        text.alias("content"),
    )
    signature = map_texts(
        F.col("content"),
        lambda texts: forest.sign(texts, measure),
        "paths binary, reach int",
    )
    signatures = IterationStore(documents.sparkSession, "forest").save(
        contents.withColumn("signature", signature).select(
            "id", "digest", F.octet_length("content").alias("size"), "signature.*"
        )
    )
    depth_counts = (
        signatures.dropna(subset="digest")
        .groupBy("reach")
        .agg(F.count_distinct("digest"))
    )
    prefix_length = forest.prefix_length(dict(depth_counts.collect()), threshold)
    items = collapse_exact_duplicates(signatures)
    postings = forest.subtrees(
        join_node_rows(signatures.select("id", "digest", "paths"), items), prefix_length
    )
    return cluster_by_similarity(
        items, postings, contents, measure, block_nodes
    ).selectExpr("id AS doc_id", "class_id", "n_links", "id = class_id AS kept")


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the documents that ``cluster_by_jaccard`` marked as ``kept``, with all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    duplicate_ids = materialize_lookup(clusters.filter(~F.col("kept")).select("doc_id"))
    retained = documents.join(duplicate_ids, "doc_id", "left_anti")
    repeated_ids = find_large_groups(retained.select("doc_id").dropna(), ["doc_id"], 1)
    if repeated_ids is not None:
        repeated_ids = materialize_lookup(repeated_ids)
        deduplicated = retained.join(
            repeated_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        retained = retained.join(repeated_ids, "doc_id", "left_anti").unionByName(
            deduplicated
        )
    return retained.to(documents.schema)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of corresponding paths in two arrays."""
    return np.logical_and.accumulate(left == right, axis=-1).sum(axis=-1)
