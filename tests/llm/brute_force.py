"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = len(neighbours[node]), root
                stack += neighbours[node]
    return components


def jaccard_clusters(texts: Mapping[int, str | None]) -> dict[int, tuple[int, int]]:
    """Cluster texts by all-pairs Jaccard similarity of their five-word shingles."""
    shingles = {}
    for doc_id, text in texts.items():
        if words := whitespace_tokenize(text):
            shingles[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }
    edges = []
    for left, right in combinations(shingles, 2):
        n_shared = len(shingles[left] & shingles[right])
        if 5 * n_shared >= 4 * (len(shingles[left]) + len(shingles[right]) - n_shared):
            edges.append((left, right))
    return connected_components(texts, edges)


def cosine_clusters(
    rows: list[tuple], threshold: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Cluster (id, vector, label) rows by all-pairs cosine similarity within each label."""
    normalized = [
        (vec_id, np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    ]
    pairs = combinations(normalized, 2)
    edges = [
        (a[0], b[0]) for a, b in pairs if a[2] == b[2] and a[1] @ b[1] >= threshold
    ]
    return connected_components([row[0] for row in rows], edges)


def contamination(documents: list[tuple], benchmark: list[tuple]) -> Counter:
    """Match benchmark n-grams against every document with a sliding window.

    Return a Counter of (document id, word count, matched word count, sorted item ids).
    """

    def split_words(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_LOWER))
        )

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := split_words(text):
            for start in range(max(len(words) - 9, 1)):
                items_by_ngram[words[start : start + 10]].add(item_id)
    results = Counter()
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in documents:
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[words[start : start + length]]
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(map(str, item_ids - {None}))),
        ] += 1
    return results


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return (token count, known token count, training token count, log10 probability) per text."""
    counts = Counter(
        token for text in training_texts for token in [*whitespace_tokenize(text), None]
    )
    total = counts.total()
    scores = []
    for text in texts:
        frequencies = [counts[token] for token in [*whitespace_tokenize(text), None]]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in frequencies
        )
        scores.append((len(frequencies), np.count_nonzero(frequencies), total, score))
    return scores


def deficit_round_robin(
    totals: list[int], shares: list[float], window_size: int, packet_size: int
) -> list[int]:
    """Simulate deficit round robin and return the queue index of each emitted token."""
    remaining = list(totals)
    deficits = [0.0] * len(totals)
    schedule = []
    while any(remaining):
        weights = [share if tokens else 0 for share, tokens in zip(shares, remaining)]
        for queue, weight in enumerate(weights):
            deficits[queue] += window_size * weight / sum(weights)
            while remaining[queue] and deficits[queue] >= packet_size:
                schedule += [queue] * min(packet_size, remaining[queue])
                remaining[queue] = max(remaining[queue] - packet_size, 0)
                deficits[queue] -= packet_size
    return schedule


def whitespace_tokenize(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
