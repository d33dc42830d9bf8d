"""Finding passages of benchmark items in training documents, in built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.phrase_index import MAX_PHRASE_WORDS, PhraseIndex, split_words
from kerbline.scratch import IterationStore
from kerbline.toolkit.joins import materialize_lookup


@dataclass(frozen=True)
class ContaminationMatches:
    """The ``matches`` of the benchmark's ``windows`` in the documents of an ``index``."""

    index: PhraseIndex
    windows: DataFrame
    matches: DataFrame

    def spans(self) -> DataFrame:
        """List ``doc_id``, ``item_id``, ``start`` word, ``length`` and ``exact`` of every match."""
        named = self._with_items().join(self.index.documents(), "doc")
        return named.select("doc_id", "item_id", "start", "length", "exact")

    def per_document(self) -> DataFrame:
        """Summarise the matches of every input row.

        ``n_hit`` counts the words inside any exact match, and ``contaminated`` says that there are
        some. ``item_ids`` are the items with an exact match and ``near_item_ids`` those with only a
        proximity match, both as sorted strings.
        """
        end = F.col("start") + F.col("length")
        in_order = Window.partitionBy("doc").orderBy("start", "length")
        covered = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        hits = self.matches.filter("exact").select(
            "doc",
            F.greatest(end - F.greatest("start", covered), F.lit(0)).alias("new_words"),
        )
        item = F.col("item_id").cast("string")
        found = (
            hits.unionByName(self._with_items(), allowMissingColumns=True)
            .groupBy("doc")
            .agg(
                F.sum("new_words").alias("n_hit"),
                F.collect_set(F.when(F.col("exact"), item)).alias("exactly"),
                F.collect_set(item).alias("nearly"),
            )
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        none = F.array().cast("array<string>")
        only_nearly = F.array_except("nearly", "exactly")
        return (
            self.index.documents()
            .join(found, "doc", "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                (n_hit > 0).alias("contaminated"),
                F.sort_array(F.coalesce("exactly", none)).alias("item_ids"),
                F.sort_array(F.coalesce(only_nearly, none)).alias("near_item_ids"),
            )
        )

    def _with_items(self) -> DataFrame:
        return self.matches.join(
            materialize_lookup(self.windows.select("phrase", "item_id")), "phrase"
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> ContaminationMatches:
    """Search the ``text`` of documents for every ``window`` consecutive words of benchmark items.

    An item of fewer words, but not none, is one window. A proximity match has each word at most
    ``slop`` places off, which catches inserted and swapped words.

    Null text has no words. Every row of ``documents`` is a document of its own, even if its
    ``doc_id`` is null or repeats. Rows with one ``item_id`` are one item, and an item without an id
    hits words but is not listed. Other columns are ignored.
    """
    if not 0 < window <= MAX_PHRASE_WORDS or slop < 0:
        raise ValueError(
            f"window must be 1 to {MAX_PHRASE_WORDS} words and slop not negative"
        )
    store = IterationStore(documents.sparkSession, "leaks")
    firsts = F.sequence(
        F.lit(1), F.greatest(F.size("all_words") - window + 1, F.lit(1))
    )
    listed = (
        benchmark.select("item_id", split_words(F.col("text")).alias("all_words"))
        .filter(F.size("all_words") > 0)
        .withColumn("first", F.explode(firsts))
        .select("item_id", F.slice("all_words", F.col("first"), window).alias("words"))
        .distinct()
    )
    phrases = store.save(
        listed.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    index = PhraseIndex.build(
        documents, phrases.select(F.explode("words").alias("term"))
    )
    return ContaminationMatches(
        index, listed.join(phrases, "words"), store.save(index.find(phrases, slop))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Keep, with all their columns, the rows whose text holds no window of the benchmark.

    The text alone decides, so null and repeated ids make no difference.
    """
    fingerprint = F.sha2(documents["text"], 256)
    keyed = documents.select(fingerprint.alias("doc_id"), "text")
    spans = find_contamination(keyed, benchmark, window, slop=0).spans()
    leaked = materialize_lookup(spans.select("doc_id").distinct())
    return documents.join(leaked, fingerprint == leaked["doc_id"], "left_anti")
