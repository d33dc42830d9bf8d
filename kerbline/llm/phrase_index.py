"""A positional inverted index that finds phrases exactly or nearly, in built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.texts import ascii_lower
from kerbline.scratch import IterationStore
from kerbline.toolkit.joins import prepare_for_skew_join, materialize_lookup

# A word of lower-cased text: digits, a-z and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_PHRASE_WORDS = 63

# Posted after the last word of every text. It alone carries the id, and its position is the number
# of words.
_END_SENTINEL = ""
# Postings are also joined on stretches of positions, so that a word repeated all through one long
# text meets only its neighbours.
_STRETCH = 64


def split_words(text: Column) -> Column:
    """Split a text into words, with A-Z lower-cased. Null has none."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Stored ``postings``: each ``term`` with its ``position`` in input row number ``doc``."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, terms: DataFrame | None = None) -> PhraseIndex:
        """Index the ``text`` of all rows in one pass.

        If the ``term`` values that will be asked for are known, only their postings are stored.
        """
        words = F.concat(split_words(F.col("text")), F.array(F.lit(_END_SENTINEL)))
        postings = documents.select(
            F.monotonically_increasing_id().alias("doc"), "doc_id", "text"
        ).select("doc", "doc_id", F.posexplode_outer(words).alias("position", "term"))
        if terms is not None:
            end = documents.sparkSession.range(1).select(
                F.lit(_END_SENTINEL).alias("term")
            )
            wanted = materialize_lookup(terms.select("term").union(end).distinct())
            postings = postings.join(wanted, "term", "left_semi")
        postings = postings.withColumn(
            "doc_id", F.when(F.col("term") == _END_SENTINEL, F.col("doc_id"))
        )
        return cls(IterationStore(documents.sparkSession, "postings").save(postings))

    def documents(self) -> DataFrame:
        """List every indexed row as ``doc``, ``doc_id`` and ``n_words``."""
        ends = self.postings.filter(F.col("term") == _END_SENTINEL)
        return ends.select(
            "doc", "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of ``phrases``, which have a unique ``phrase`` id and ``words``.

        The rarest word of a phrase fixes where an occurrence would ``start``. It is a match if
        every word stands at most ``slop`` places from where it belongs, and ``exact`` if all stand
        in place. Gives ``doc``, ``phrase``, ``start``, ``length`` and ``exact``.

        The lists of the two rarest words are intersected first. The long lists of common words
        are then needed only for the documents that are left.
        """
        store = IterationStore(phrases.sparkSession, "phrases")
        slots = store.save(self._by_rarity(phrases))

        def ranked(column: str, rank: Column | int) -> Column:
            return F.max(F.when(F.col("rank") == rank, F.col(column)))

        second = F.least("length", F.lit(2))
        rarest = slots.groupBy("phrase").agg(
            ranked("term", 1).alias("anchor"),
            ranked("slot", 1).alias("anchor_slot"),
            ranked("term", second).alias("term"),
            ranked("slot", second).alias("slot"),
        )
        proposed = (
            self.postings.select("doc", "position", F.col("term").alias("anchor"))
            .join(materialize_lookup(rarest), "anchor")
            .selectExpr(
                "doc", "phrase", "position - anchor_slot AS start", "term", "slot"
            )
        )
        second_lists = self._restricted_to(
            slots.filter(F.col("rank") == second), "term"
        )
        likely = store.save(
            _intersect_postings(proposed, second_lists, slop).select(
                "doc", "phrase", "start"
            )
        )

        in_place = F.col("position") == F.col("start") + F.col("slot")
        expected = likely.join(materialize_lookup(slots.drop("rank")), "phrase")
        return (
            _intersect_postings(expected, self._restricted_to(likely, "doc"), slop)
            .groupBy("doc", "phrase", "start", "length")
            .agg(
                _all_slots_match(F.lit(True)).alias("complete"),
                _all_slots_match(in_place).alias("exact"),
            )
            .filter("complete")
            .drop("complete")
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Give the ``term`` in each ``slot`` of a phrase its ``rank`` by count in the corpus."""
        counts = prepare_for_skew_join(self.postings.groupBy("term").count())
        rarest_first = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "slot"
        )
        slots = phrases.select(
            "phrase",
            F.size("words").alias("length"),
            F.posexplode("words").alias("slot", "term"),
        )
        ranked = slots.join(counts, "term", "left")
        return ranked.withColumn("rank", F.row_number().over(rarest_first)).drop(
            "count"
        )

    def _restricted_to(self, rows: DataFrame, key: str) -> DataFrame:
        return self.postings.join(
            materialize_lookup(rows.select(key).distinct()), key, "left_semi"
        )


def _intersect_postings(
    expected: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join each expected ``term`` with its postings within ``slop`` of ``start`` plus ``slot``."""
    place = F.col("start") + F.col("slot")
    stretches = F.sequence(
        F.floor((place - slop) / _STRETCH), F.floor((place + slop) / _STRETCH)
    )
    postings = postings.withColumn("stretch", F.floor(F.col("position") / _STRETCH))
    return (
        expected.withColumn("stretch", F.explode(stretches))
        .join(postings.hint("merge"), ["doc", "term", "stretch"])
        .filter(F.abs(F.col("position") - place) <= slop)
    )


def _all_slots_match(condition: Column) -> Column:
    """Aggregate to whether each slot of a phrase has a posting that meets ``condition``."""
    filled = F.bit_or(
        F.call_function("shiftleft", condition.cast("long"), F.col("slot"))
    )
    return F.bit_count(filled) == F.col("length")
