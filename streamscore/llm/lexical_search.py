"""Ranked lexical search over a whole corpus, with documents of equal relevance scored once.

Only the terms of the search items matter to a score. Restricted to them, many documents become the same bag of terms:
copies, boilerplate pages and texts that hold few of the terms. Documents are put into classes of equal term frequencies and
equal length norm ``m``, found by a hash and verified by the bags themselves. Each class is scored once, and the best
classes of an item are expanded to their documents by ascending id.

All scores are whole numbers, so they don't depend on the order in which terms are added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.llm.common import paired_blocks, staged, text_of
from streamscore.llm.decontamination import benchmark_words

CLASSES_PER_BLOCK = 1 << 14
ITEMS_PER_BLOCK = 1 << 8
# Share of a document's length in its norm, in percent.
_LENGTH_SHARE = 75


def item_terms(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct items with their words, and the numbered vocabulary of all of them.

    The vocabulary also holds the empty text, which every document gets as a term, so that those without any other remain.
    """
    rows = staged(items.select(F.col("item_id").cast("string").alias("name"), "item_id", benchmark_words(text_of()).alias("words"))
                  .distinct().withColumn("row", F.monotonically_increasing_id()), "search-items")
    terms = rows.select(F.explode(F.array_append("words", F.lit(""))).alias("term")).unionByName(
        rows.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    return rows, staged(terms.withColumn("number", F.monotonically_increasing_id()), "search-terms")


def term_bags(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Each document with its length ``n`` and its item terms, ascending and repeated as often as they occur."""
    words = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                             benchmark_words(text_of()).alias("words"))
    return staged(words.select("row", "doc_id", F.size("words").alias("n"),
                               F.explode(F.array_append("words", F.lit(""))).alias("term"))
                  .join(terms, "term").groupBy("row", "doc_id", "n")
                  .agg(F.array_sort(F.collect_list("number")).alias("bag")).where("n > 0"), "term-bags")


def _first(rows: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key. Spark cuts a hot key to ``k`` rows in every task before it shuffles."""
    return rows.withColumn("rank", F.row_number().over(W.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)


def score_classes(classes: DataFrame, weights: DataFrame, blocks: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` best classes in every block for each item: ``item, class, score, first_doc``.

    ``classes`` has ``row, m, bag, first_doc``; ``weights`` has an item's ``row``, a term's ``number`` and the term's weight
    times its occurrences in the item.
    """

    def search(bags: pa.Table, wanted: pa.Table) -> pa.Table:
        found = {"item": [], "class": [], "score": [], "first_doc": []}
        if bags.num_rows and wanted.num_rows:
            bags = bags.sort_by([("first_doc", "ascending"), ("row", "ascending")])
            lists = bags["bag"].combine_chunks()
            lengths = np.diff(lists.offsets.to_numpy())
            # One posting for each class and term, in the order of terms.
            postings = np.stack((lists.flatten().to_numpy(), np.repeat(np.arange(len(lengths)), lengths)))
            (numbers, holders), tf = np.unique(postings, axis=1, return_counts=True)
            gains = 1_000_000_000 * tf // (1000 * tf + 8 * bags["m"].to_numpy()[holders])
            items, place = np.unique(wanted["row"].to_numpy(), return_inverse=True)
            order = np.argsort(wanted["number"].to_numpy(), kind="stable")
            terms, place, weight = wanted["number"].to_numpy()[order], place[order], wanted["weight"].to_numpy()[order]
            scores = np.zeros((len(items), len(lengths)), np.int64)
            distinct, starts = np.unique(terms, return_index=True)
            for term, start, stop in zip(distinct, starts, [*starts[1:], len(terms)]):
                a, b = np.searchsorted(numbers, (term, term + 1))
                scores[place[start:stop, None], holders[a:b]] += weight[start:stop, None] * gains[a:b]
            rows, firsts = bags["row"].to_numpy(), bags["first_doc"].to_pylist()
            for item, own in zip(items.tolist(), scores):
                best = np.flatnonzero(own > 0)
                if len(best) > k:
                    best = best[own[best] >= np.partition(own[best], -k)[-k]]
                for number in best[np.argsort(-own[best], kind="stable")[:k]].tolist():
                    for name, value in zip(found, (item, rows[number], own[number], firsts[number])):
                        found[name].append(value)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return paired_blocks(classes, weights, *blocks).applyInArrow(search, "item long, class long, score long, first_doc long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scoring documents of each item: ``item_id, rank, doc_id, score``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. A term's weight falls with
    the number of documents that hold it; its gain in a document rises with its occurrences there, less in long documents. A word
    that an item repeats counts each time. Only scores above 0 are returned; equal scores rank by document id.

    Null and empty texts have no words: such documents are never found and such items find nothing. Rows that repeat an item's
    id and words are one item. Documents that repeat an id count each; those without id come last among equal scores. Other
    columns are ignored. An empty table on either side gives no rows.
    """
    rows, terms = item_terms(items)
    bags = term_bags(documents, terms)
    n_docs, n_words = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = bags.select(F.explode(F.array_distinct("bag")).alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2).cast("double") / (2 * F.col("df") + 1)))
    weights = staged(rows.select("row", F.explode("words").alias("term")).groupBy("row", "term").agg(F.count(F.lit(1)).alias("times"))
                     .join(terms, "term").join(held, "number")
                     .select("row", "number", (weight * F.col("times")).alias("weight")), "term-weights")
    # The product may exceed 64 bits in a large corpus; the quotient doesn't.
    share = F.expr(f"({_LENGTH_SHARE} * cast(n as decimal(38, 0)) * {n_docs}) div {max(n_words, 1)}")
    keyed = bags.withColumn("m", 100 - _LENGTH_SHARE + share).withColumn("digest", F.xxhash64("m", "bag"))
    same = ["digest", "m", "bag"]
    classes = staged(keyed.where(F.size("bag") > 1).groupBy(*same).agg(F.min("doc_id").alias("first_doc"))
                     .withColumn("row", F.monotonically_increasing_id()), "bag-classes")
    blocks = classes.count() // CLASSES_PER_BLOCK + 1, rows.count() // ITEMS_PER_BLOCK + 1
    # A document precedes all of a class if its own class scores higher, or as high with a smaller first id, so the
    # documents wanted lie in the k best classes.
    best = staged(_first(score_classes(classes.select("row", "m", "bag", "first_doc"), weights, blocks, k), ["item"],
                         [F.desc("score"), F.asc_nulls_last("first_doc"), F.asc("class")], k).drop("rank"), "best-classes")
    chosen = classes.join(best.select(F.col("class").alias("row")).distinct(), "row").select(*same, F.col("row").alias("class"))
    by_id = [F.asc_nulls_last("doc_id"), F.asc("row")]
    members = _first(keyed.join(chosen, same).select("class", "doc_id", "row"), ["class"], by_id, k).drop("rank")
    ranked = _first(best.join(members, "class").select("item", "score", "doc_id", "row"), ["item"], [F.desc("score"), *by_id], k)
    return (ranked.join(rows.select(F.col("row").alias("item"), "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))
