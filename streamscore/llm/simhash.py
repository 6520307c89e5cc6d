"""Near-duplicate detection by SimHash fingerprints and covering locality-sensitive hashing.

Each bit position gets a non-zero code of radius + 1 bits, and each non-zero query code selects the positions whose code
has an odd overlap with it. The codes of any ``radius`` positions leave some query code orthogonal to them all, so two
fingerprints within the radius agree on every bit that this query's mask keeps: they always meet in some table.
Links are found inside the buckets of the tables, without comparing all pairs of a bucket: its fingerprints differ only
in bits that the mask drops, and two of them within the radius share a point halfway between them. All fingerprints
around a point are linked to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.llm.common import staged
from streamscore.llm.components import connected_components

BITS = 64
# Shingles whose hashes are held at once while a fingerprint is summed up.
_HASHES = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if more than half of the XXH64 hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(starts), _HASHES):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[k:k + _HASHES], stops[k:k + _HASHES])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, simhash`` for every row; a text without words has fingerprint zero."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks)], ["doc_id", "simhash"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(batches, "doc_id long, simhash long"))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of the covering tables: any two fingerprints within ``radius`` agree under one of them."""
    codes = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((bit % codes + 1) & query).bit_count() % 2)
            for query in range(1, codes + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def halfway_flips(masks: list[int], radius: int) -> list[tuple[int, int, bool]]:
    """``table, flip, hub``: bit changes that lead from a fingerprint to the halfway points of its bucket in each table.

    Of two fingerprints within the radius, one reaches their common point by a ``hub`` change, the other by any.
    """
    near, far = radius // 2, radius - radius // 2
    return [(table, _signed(sum(1 << bit for bit in bits)), size <= near)
            for table, mask in enumerate(masks) for size in range(far + 1)
            for bits in combinations([bit for bit in range(BITS) if not mask >> bit & 1], size)]


def fingerprint_links(marks: DataFrame, radius: int, masks: list[int] | None = None) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``marks(simhash)`` within ``radius`` bits of each other.

    ``masks`` are the bits that each table compares, by default those that cover every pair within the radius.
    """
    masks = covering_masks(radius) if masks is None else masks
    tables = F.array(*[F.struct(F.lit(k).alias("table"), F.col("simhash").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                       for k, mask in enumerate(masks)])
    buckets = marks.select("simhash", F.explode(tables).alias("at")).select("simhash", "at.*")
    shared = buckets.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    meeting = staged(buckets.join(shared, ["table", "key"], "left_semi").select("table", "simhash"), "meeting")
    # A row per table and dropped bit; their number depends on the radius alone.
    changes = pa.table(dict(zip(("table", "flip", "hub"), zip(*halfway_flips(masks, radius)))))
    flips = F.broadcast(marks.sparkSession.createDataFrame(changes))
    around = meeting.join(flips, "table").select("table", "simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("point"), "hub")
    hubs = (around.groupBy("table", "point")
            .agg(F.min(F.when(F.col("hub"), F.col("simhash"))).alias("b"), F.count(F.lit(1)).alias("n"))
            .where("n > 1 and b is not null"))
    return (around.join(hubs, ["table", "point"]).where("simhash != b")
            .select(F.col("simhash").alias("a"), "b").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id reachable. Equal fingerprints are one node, so groups of exact copies cost one row. Words are split at ASCII
    white space and A-Z lower-cased; null and empty texts have fingerprint zero and are linked like others. A row
    without id belongs to a group but never names it; rows that repeat an id count each. An empty table returns
    no rows.
    """
    rows = staged(fingerprints(documents, shingle), "simhash")
    marks = staged(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    parts = connected_components(fingerprint_links(marks, radius))
    homes = marks.join(parts, F.col("simhash") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    names = homes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(homes.join(names, "component").select("simhash", "component_id"), "simhash-components")
    return (rows.join(named, "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))
