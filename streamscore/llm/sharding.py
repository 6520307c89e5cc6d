"""Packing indivisible groups of documents into shards by best-fit decreasing.

Groups enter in order of size, largest first, and each goes to the bin with the tightest remaining capacity that
holds it. Groups of equal size are interchangeable, so the packing runs over size classes (a count for each), and
Spark then deals the groups of a class to the bins the class was given.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.llm.common import running_total, staged, text_of

# Sizes below 2 ** (CLASS_BITS + 1) form classes of their own; larger ones share a class with sizes that agree in their
# leading CLASS_BITS + 1 bits. This bounds the classes of any corpus to a few hundred thousand.
CLASS_BITS = 12


class CapacityTree:
    """Bins ordered by remaining capacity, in a treap: insert and tightest fit take logarithmic time."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(7)

    def insert(self, room: int, number: int) -> None:
        low, high = self._split(self._root, (room, number))
        self._root = self._merge(self._merge(low, [(room, number), self._random.random(), None, None]), high)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room that holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        path, node = None, high
        while node[2] is not None:
            path, node = node, node[2]
        if path is None:
            high = node[3]
        else:
            path[2] = node[3]
        self._root = self._merge(low, high)
        return node[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(classes: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Pack ``(size, count)`` classes into as few bins of ``capacity`` as best fit decreasing needs.

    Returns ``(class position in decreasing size, bin, groups)`` in the order of placing. A group larger than
    the capacity gets a bin of its own.
    """
    tree, bins, placed = CapacityTree(), 0, []
    for position, (size, count) in enumerate(sorted(classes, reverse=True)):
        while count:
            found = tree.pop_tightest(size)
            if found is None:
                found, bins = (max(capacity, size), bins), bins + 1
            room, number = found
            fits = min(count, room // size)
            placed.append((position, number, fits))
            tree.insert(room - fits * size, number)
            count -= fits
    return placed


def pack_evenly(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Best-fit-decreasing packing into at most ``shards`` bins of the least capacity found to suffice.

    Groups above an even share of the rest take a shard each; capacity for the others is that even share, raised in
    small steps until they fit.
    """
    ordered = sorted(classes, reverse=True)
    rest, free, alone = sum(size * count for size, count in ordered), shards, 0
    for size, count in ordered:
        while count and free > 1 and size * free > rest:
            rest, free, alone, count = rest - size, free - 1, alone + 1, count - 1
    head, tail, left = [], [], alone
    for position, (size, count) in enumerate(ordered):
        own = min(left, count)
        head += [(position, alone - left + k, 1) for k in range(own)]
        left -= own
        tail.append((position, size, count - own))
    kept = [(position, size, count) for position, size, count in tail if count]
    even, slack = -(-rest // free), 0
    while kept:
        placed = best_fit_decreasing([(size, count) for _, size, count in kept], even + slack)
        if max(number for _, number, _ in placed) < free:
            return head + [(kept[position][0], alone + number, count) for position, number, count in placed]
        slack = slack * 2 or max(1, even // 100_000)
    return head


def size_class(size: Column) -> Column:
    """The size with all but its leading bits cleared."""
    unit = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.length(F.bin(size)) - (CLASS_BITS + 1)))
    return (F.floor(size / unit) * unit).cast("long")


def shard_documents(documents: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Deal all documents to ``shards`` shards of nearly equal bytes, equal texts together.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one; a null text has none),
    ``text_crc32``, ``shard`` and ``slot`` (place within the shard, gapless from 0, in seeded random order). A null text
    is grouped with empty ones. A group above an even share fills a shard by itself. Repeated rows count each;
    an empty table returns no rows.
    """
    spark, text = documents.sparkSession, text_of()
    rows = staged(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")), "shard-sizes")
    groups = (rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
              .withColumn("class", size_class(F.col("bytes")))
              .withColumn("place", F.xxhash64(F.lit(seed), F.col("digest"))).withColumn("one", F.lit(1)))
    groups = staged(groups, "shard-groups")
    # One row for each size class: the largest size stands for the class, so no bin overflows.
    classes = sorted(((r["bytes"], r["n"], r["class"]) for r in groups.groupBy("class")
                      .agg(F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    runs, dealt = [], {}
    for position, number, count in pack_evenly([(size, n) for size, n, _ in classes], shards):
        first = dealt.get(position, 0)
        runs.append((classes[position][2], first, first + count, number))
        dealt[position] = first + count
    plan = spark.createDataFrame(runs, "of long, first long, stop long, shard int")
    numbered = running_total(groups, ["class"], "place", "one", "number", ties=("digest",))
    homes = numbered.join(plan, (F.col("class") == F.col("of")) & (F.col("number") >= F.col("first"))
                          & (F.col("number") < F.col("stop"))).select("digest", "shard")
    homed = (rows.join(staged(homes, "shard-homes"), "digest")
             .withColumn("place", F.xxhash64(F.lit(seed), F.col("doc_id"))).withColumn("one", F.lit(1)))
    return (running_total(homed, ["shard"], "place", "one", "slot", ties=("doc_id", "digest"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
