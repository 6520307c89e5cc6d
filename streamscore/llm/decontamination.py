"""Benchmark decontamination with a positional inverted index of the training text.

Every window of consecutive benchmark words has a rarest term, counted over the training documents. The index stores the
positions of those terms only. Subtracting a term's place in its benchmark item from each posting turns lists of
different terms into alignments of item and document that can be intersected; aligned texts are then compared word by
word for exact phrases, and alignments that nearly agree give proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.llm.common import ascii_lower, staged, text_of

# Benchmark words are runs of ASCII letters and digits and of any character beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """The lower-cased words of a text, in order; empty for null."""
    return F.filter(F.split(ascii_lower(text), _BETWEEN_WORDS), lambda word: word != "")


def _item_words(benchmark: DataFrame) -> DataFrame:
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             benchmark_words(text_of()).alias("item_words"))
            .where(F.size("item_words") > 0).distinct()
            .withColumn("item", F.xxhash64("item_id", "item_words")))


def rare_terms(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Each item with ``rare``: how many documents' words equal each of its words, with place and term."""
    placed = items.select("item", F.posexplode("item_words").alias("place", "term"))
    vocabulary = staged(placed.select("term").distinct(), "benchmark-terms")
    counts = (documents.select(F.explode(benchmark_words(text_of())).alias("term"))
              .join(vocabulary, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    terms = (placed.join(staged(counts, "term-counts"), "term", "left")
             .groupBy("item").agg(F.array_sort(F.collect_list(F.struct("place", "term", "n"))).alias("terms")))
    by_rarity = F.transform("terms", lambda t: F.struct(F.coalesce(t["n"], F.lit(0)).alias("n"), t["place"], t["term"]))
    return staged(terms.select("item", by_rarity.alias("rare")), "rare-terms")


def rare_anchors(rare: DataFrame, window: int) -> DataFrame:
    """The rarest term of every item window: ``item, place, term``.

    A window with a term that no document has can't occur and gets no anchor.
    """
    width = F.least(F.lit(window), F.size("rare"))
    starts = F.sequence(F.lit(1), F.size("rare") - width + 1)
    rarest = F.array_distinct(F.transform(starts, lambda s: F.array_min(F.slice(F.col("rare"), s, width))))
    return (rare.select("item", F.explode(rarest).alias("anchor")).where("anchor.n > 0")
            .select("item", "anchor.place", "anchor.term"))


def half_windows(rare: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` item words with its rarest term: ``item, start, words, term, place`` (within the run).

    Items that share a phrase share the value of ``words``, a hash of the run.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size("rare") - size + 1), lambda s: F.struct(
        (s - 1).alias("start"), F.slice("rare", s, size).alias("run")))
    return (rare.where(F.size("rare") >= size).select("item", F.explode(runs).alias("w"))
            .select("item", "w.start", F.xxhash64(F.transform("w.run", lambda r: r["term"])).alias("words"),
                    F.array_min("w.run").alias("anchor")).where("anchor.n > 0")
            .select("item", "start", "words", "anchor.term", (F.col("anchor.place") - F.col("start")).alias("place")))


def positional_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, position`` of the given terms in all documents, written as a table."""
    return staged(documents.select("doc_id", F.posexplode(benchmark_words(text_of())).alias("position", "term"))
                  .join(terms.select("term").distinct(), "term"), "postings")


def alignments(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Offset-adjusted posting lists intersected: ``doc_id, item, shift`` and how many anchors agree on it.

    ``shift`` is the document position at which the item's first word would stand.
    """
    return (index.join(anchors, "term").withColumn("shift", F.col("position") - F.col("place"))
            .groupBy("doc_id", "item", "shift").agg(F.count(F.lit(1)).alias("agreeing")))


def proximity_matches(index: DataFrame, halves: DataFrame, size: int, slop: int = 5) -> DataFrame:
    """Pairs ``doc_id, item`` in which the rarest terms of two successive runs of an item stand nearly in place.

    Their distance may differ from the item's by up to ``slop`` words. Each distinct run is looked up once, whatever the
    number of items that hold it; only successive runs that a document really holds are traced back to items.
    """
    lists = index.join(halves.select("words", "term", "place").distinct(), "term")
    after = W.partitionBy("doc_id").orderBy("at").rangeBetween(size - slop, size + slop)
    pairs = (lists.select("doc_id", "words", (F.col("position") - F.col("place")).alias("at"))
             .select("doc_id", "words", F.collect_set("words").over(after).alias("following"))
             .select("doc_id", "words", F.explode("following").alias("next")).distinct())
    # Right after a run, or one word later where that word is missing.
    ends = F.explode(F.array(F.col("start") + size, F.col("start") + size + 1)).alias("start")
    follow = halves.select("item", "words", ends).join(halves.select("item", F.col("words").alias("next"), "start"), ["item", "start"])
    return pairs.join(follow.select("item", "words", "next").distinct(), ["words", "next"]).select("doc_id", "item").distinct()


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Find benchmark phrases of ``window`` words (or whole shorter items) in each document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``n_items``, ``items_sha256`` (of the items found, sorted as strings and joined by commas), ``contaminated``
    (at least one in ``one_in`` words is hit) and ``near_items``: the other items of which rare terms of successive runs stand
    nearly in place, as in a passage with a word inserted or left out. They don't count as hits. A null text has no words; items without words never match; rows
    that repeat an id are judged by their own text; items without id count as hits but aren't named. With an
    empty benchmark nothing is contaminated.
    """
    items = staged(_item_words(benchmark), "benchmark-items")
    rare = rare_terms(documents, items)
    anchors = staged(rare_anchors(rare, window), "anchors")
    # Half as wide as a phrase, so that a passage broken by one word still holds whole runs.
    half = max(1, window // 2)
    halves = staged(half_windows(rare, half), "half-windows")
    # Rows that share an id, or have none, are told apart by their text.
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    index = positional_index(keyed.select(F.col("row").alias("doc_id"), "text"),
                             anchors.select("term").union(halves.select("term")))
    aligned = (alignments(index, anchors).join(items, "item").groupBy(F.col("doc_id").alias("row"))
               .agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("aligned")))
    near = (proximity_matches(index, halves, half).join(items, "item").groupBy(F.col("doc_id").alias("row"))
            .agg(F.collect_set("item_id").alias("near")))
    found = aligned.join(near, "row", "full")

    def occurrences(a: Column) -> Column:
        width = F.least(F.lit(window), F.size(a["item_words"]))
        starts = F.sequence(F.lit(0), F.size(a["item_words"]) - width)
        same = F.filter(starts, lambda s: (a["shift"] + s >= 0) & (
            F.slice(a["item_words"], s + 1, width)
            == F.slice(F.col("words"), F.greatest(a["shift"] + s, F.lit(0)) + 1, width)))
        return F.struct(a["item_id"].alias("item_id"), F.flatten(F.transform(
            same, lambda s: F.sequence(a["shift"] + s, a["shift"] + s + width - 1))).alias("hit"))

    matched = F.filter(F.transform("aligned", occurrences), lambda m: F.size(m["hit"]) > 0)
    # Written before it is used: a filter on the result would otherwise be pushed below and cut texts anew per phrase.
    judged = staged(keyed.join(staged(found, "alignments"), "row", "left")
              .select("doc_id", benchmark_words(text_of()).alias("words"), "aligned", "near")
              .select("doc_id", "near", F.size("words").cast("long").alias("n_words"),
                      F.when(F.col("aligned").isNotNull(), matched).alias("matched")), "judged-documents")
    hit = F.size(F.array_distinct(F.flatten(F.transform("matched", lambda m: m["hit"]))))
    named = F.array_sort(F.array_distinct(F.filter(F.transform("matched", lambda m: m["item_id"]),
                                                   lambda i: i.isNotNull())))
    none = F.array().cast("array<string>")
    return (judged.select("doc_id", "n_words", F.when(F.col("matched").isNull(), 0).otherwise(hit).cast("long").alias("n_hit"),
                          F.coalesce(named, none).alias("items"), F.coalesce("near", none).alias("near"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"),
                    F.array_sort(F.array_except("near", "items")).alias("near_items")))
