"""Removal of repeated runs of lines, found with a suffix array over line ids.

The suffix array sorts every position of every document by the lines that follow it. It is built by prefix doubling:
ranks by the first line, then by the first 2, 4, 8 ... lines, each from two ranks of the round before. Suffixes that share
their first ``length`` lines are neighbours in the array, an interval of common prefix at least that long, and
two overlapping ranks name the interval. Positions whose prefix nobody shares leave the array, and doubling stops at
the length where every run holds enough words to count, since deeper order changes no decision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.llm.common import staged, text_of

_LINES = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("place", pa.int32()), ("high", pa.int64()),
                    ("low", pa.int64()), ("lengths", pa.list_(pa.int32()))])


def shortest_runs(words: list[int], least: int) -> list[list[int]]:
    """For each line, the lengths of the runs starting there that a repeated run of ``least`` words can't do without.

    These are the shortest run from each line on and the shortest run up to each line that hold ``least`` words. Every line
    of a longer repeated run lies in one of them, and they repeat with it.
    """
    total, lengths = [0, *accumulate(words)], [set() for _ in words]
    stop = 0
    for start in range(len(words)):
        while stop < len(total) and total[stop] - total[start] < least:
            stop += 1
        if stop == len(total):
            break
        lengths[start].add(stop - start)
    start = 0
    for stop in range(1, len(total)):
        while start + 1 < stop and total[stop] - total[start + 1] >= least:
            start += 1
        if total[stop] - total[start] >= least:
            lengths[start].add(stop - start)
    return [sorted(own) for own in lengths]


def line_table(documents: DataFrame, least: int) -> DataFrame:
    """The lines with words of ``documents(doc, text_key, text)``: place, 128-bit id and the runs that start there."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in _LINES]
            for doc, key, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = [(line, len(words)) for line in text.split(b"\n") if (words := line.split())]
                for place, ((line, _), runs) in enumerate(zip(own, shortest_runs([n for _, n in own], least))):
                    digest = xxhash.xxh128_digest(line)
                    row = (doc, key, place, int.from_bytes(digest[:8], signed=True),
                           int.from_bytes(digest[8:], signed=True), runs)
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _LINES)], schema=_LINES)

    return documents.mapInArrow(lines, "doc long, text_key long, place int, high long, low long, lengths array<int>")


def _ranked(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Suffixes whose ``by`` columns another suffix shares, with their rank in the order of those columns."""
    shared = suffixes.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*by)
    # Row ids of a range-partitioned, sorted table rise with its order.
    ordered = staged(shared.repartitionByRange(*by).sortWithinPartitions(*by)
                     .withColumn("order", F.monotonically_increasing_id()), "suffix-order")
    return staged(suffixes.join(ordered, by).select("doc", "text_key", "place", F.col("order").alias("rank")),
                  "suffix-ranks")


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks of shared suffixes by their first ``width`` lines, for every power of two up to ``longest``."""
    width, ranks = 1, _ranked(lines.select("doc", "text_key", "place", "high", "low"), ["high", "low"])
    levels = ranks.withColumn("width", F.lit(width))
    while 2 * width <= longest and not ranks.isEmpty():
        later = W.partitionBy("doc", "text_key").orderBy("place").rangeBetween(width, width)
        pairs = ranks.withColumn("next", F.first("rank").over(later)).where("next is not null")
        width, ranks = 2 * width, _ranked(pairs, ["rank", "next"])
        levels = levels.unionByName(ranks.withColumn("width", F.lit(width)))
    return levels


def later_copies(lines: DataFrame) -> DataFrame:
    """Places of all lines inside a run that occurs before: ``doc, text_key, places``."""
    runs = lines.select("doc", "text_key", "place", F.explode("lengths").alias("length"))
    longest = runs.agg(F.max("length")).first()[0] or 0
    levels = suffix_ranks(lines, longest)
    width = F.expr("shiftleft(1, length(bin(length)) - 1)")
    head = levels.select("doc", "text_key", "place", "width", F.col("rank").alias("head"))
    tail = levels.select("doc", "text_key", F.col("place").alias("tail_place"), "width", F.col("rank").alias("tail"))
    named = staged(runs.withColumn("width", width).join(head, ["doc", "text_key", "place", "width"])
                   .withColumn("tail_place", F.col("place") + F.col("length") - F.col("width"))
                   .join(tail, ["doc", "text_key", "tail_place", "width"])
                   .select("doc", "text_key", "place", "length", "head", "tail"), "line-runs")
    interval = ["length", "head", "tail"]
    firsts = staged(named.groupBy(*interval).agg(F.min(F.struct("doc", "text_key", "place")).alias("first"),
                                                 F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-runs")
    return (named.join(firsts, interval).where(F.struct("doc", "text_key", "place") != F.col("first"))
            .select("doc", "text_key", F.explode(F.expr("sequence(place, place + length - 1)")).alias("place"))
            .groupBy("doc", "text_key").agg(F.collect_set("place").alias("places")))


def remove_repeated_lines(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Delete every line that lies in a run of at least ``least_words`` words which occurs earlier in the corpus.

    Documents are ordered by id, null ids first. Returns one row per input row: ``doc_id``, ``text`` without the
    deleted lines, ``n_lines`` (with words) and ``n_removed``. Blank lines neither break a run nor are deleted. A null text
    stays null; rows that repeat both id and text count as one document and are treated alike. An empty table returns
    no rows.
    """
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                             F.xxhash64("doc_id", "text").alias("text_key"))
    # Rows that repeat an id and text have the same lines, which count once.
    lines = staged(line_table(keyed.select("doc", "text_key", text_of().cast("binary").alias("text")), least_words).distinct(),
                   "distinct-lines")
    removed = staged(later_copies(lines), "repeated-lines")

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                lines = (text or b"").split(b"\n")
                worded = [k for k, line in enumerate(lines) if line.strip()]
                if places:
                    drop = {worded[place] for place in places}
                    text = b"\n".join([line for k, line in enumerate(lines) if k not in drop])
                texts.append(text)
                counts.append(len(worded))
                gone.append(len(places or ()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                ["doc_id", "text", "n_lines", "n_removed"])

    # The list of repeated lines grows with the corpus, so it is never broadcast.
    return (keyed.join(removed.hint("merge"), ["doc", "text_key"], "left")
            .select("doc_id", F.col("text").cast("binary").alias("text"), "places")
            .mapInArrow(rebuilt, "doc_id long, text binary, n_lines long, n_removed long")
            .withColumn("text", F.col("text").cast("string")))
