"""Mixing sources to target weights by Sainte-Lague apportionment of equal-token blocks.

The mix is dealt in blocks of equal token count. Each shard of the mix gives its blocks to sources by
highest quotients target / (2k - 1), so every shard holds the target mixture to within a block. What whole blocks miss
of a source's target is settled in words, so sources smaller than a block are in the mix too. A source lays
its documents end to end in a seeded random order and cuts that line into blocks. Shards draw their blocks in a seeded
order, and start over once a source has given all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.llm.common import running_total, staged, word_count

# Strides for drawing blocks. No block count below 2^60 is a multiple of all three primes, so one of them visits every block.
STRIDES = (1048583, 1048589, 1048601)


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Tokens wanted from each source of ``sources(source, source_size)``: adds ``target``.

    Sources in code point order, null last, take ``weights`` in turn and divide ``share`` times all tokens. A
    source gives at most ``most`` times its size; what it can't give goes to the others by weight.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    everything = W.partitionBy()
    first_full = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = first_full.rowsBetween(W.unboundedPreceding, -1)
    onward = first_full.rowsBetween(0, W.unboundedFollowing)
    free = F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    uncapped = F.when(~F.col("full"), F.col("weight"))
    level = ((F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0)))
             / F.sum(uncapped).over(everything))
    return (sources.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("full", F.col("limit") <= F.col("weight") * free / F.sum("weight").over(onward))
            .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level))
            .select("source", "source_size", "target"))


def shard_quotas(targets: DataFrame, block_tokens: int, shards: int) -> DataFrame:
    """Blocks that each shard takes from each source: ``source, shard, blocks``.

    Highest quotients are awarded in one sequence, so the quota of a shard is what its end of the sequence adds to
    the previous one. Seats that any divisor near the exact one awards are counted at once; only the quotients
    around it, a few per source, are ranked.
    """
    everything = W.partitionBy()
    per_shard = (targets.where("target > 0")
                 .withColumn("votes", F.sum("target").over(everything))
                 .withColumn("half", F.count(F.lit(1)).over(everything) / 2)
                 .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
                 .withColumn("seats", F.floor(F.round(F.col("votes") / block_tokens) * F.col("shard") / shards)))
    ideal = lambda seats: F.col("target") * seats / F.col("votes")
    per_shard = (per_shard
                 .withColumn("sure", F.greatest(F.lit(0), F.floor(ideal(F.col("seats") - F.col("half")) - 0.5)))
                 .withColumn("most", F.ceil(ideal(F.col("seats") + F.col("half")) + 0.5) + 1))
    quotient = F.col("target") / (2 * F.col("seat") - 1)
    ranked = (per_shard.withColumn("open", F.col("seats") - F.sum("sure").over(W.partitionBy("shard")))
              .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
              .withColumn("place", F.row_number().over(
                  W.partitionBy("shard").orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "seat"))))
    upto = ranked.groupBy("source", "shard").agg(
        (F.first("sure") + F.count_if(F.col("place") <= F.col("open"))).alias("upto"))
    previous = F.lag("upto", 1, 0).over(W.partitionBy("source").orderBy("shard"))
    return upto.select("source", "shard", (F.col("upto") - previous).alias("blocks"))


def shard_spans(targets: DataFrame, quotas: DataFrame, block_tokens: int, shards: int, most: float) -> DataFrame:
    """Which words each shard draws from each source: adds ``spans``, a start and stop in drawing order per shard, to targets.

    Shards take their blocks one after the other. What blocks leave of a source's target goes to one shard, chosen by
    a hash of the source; what they exceed it by is cut from the last ones. No source gives more than ``most`` times its size.
    """
    stop = F.sum("blocks").over(W.partitionBy("source").orderBy("shard")) * block_tokens
    dealt = (quotas.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("blocks") * block_tokens)
             .groupBy(F.col("source").alias("of"))
             .agg(F.array_sort(F.collect_list(F.struct("shard", "start", "stop"))).alias("dealt"), F.max("stop").alias("whole")))
    wanted = F.least(F.round("target").cast("long"), F.floor(F.col("source_size") * F.lit(float(most))))

    def reached(words: Column, shard: Column) -> Column:
        return F.least(F.col("wanted"), words + F.when(shard >= F.col("home"), F.col("left")).otherwise(0))

    spans = F.transform("dealt", lambda s: F.struct(reached(s["start"], s["shard"] - 1).alias("start"),
                                                    reached(s["stop"], s["shard"]).alias("stop")))
    nothing = F.array_repeat(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("stop")), shards)
    return (targets.join(dealt, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("wanted", wanted).withColumn("left", F.greatest(F.lit(0), F.col("wanted") - F.col("whole")))
            .withColumn("home", F.pmod(F.xxhash64("source"), F.lit(shards)) + 1)
            .select(F.col("source").alias("of"), "source_size", "target", F.coalesce(spans, nothing).alias("spans")))


def drawn_pieces(start: Column, size: Column, source_size: Column, block_tokens: int, shift: Column) -> Column:
    """A document's pieces, one per block it touches, as ``at`` (first word's place in drawing order) and ``words``.

    What follows the last whole block of a source is drawn last.
    """
    blocks = F.floor(source_size / block_tokens)
    stride = F.lit(STRIDES[-1])
    for prime in STRIDES[-2::-1]:
        stride = F.when(blocks % prime != 0, F.lit(prime)).otherwise(stride)
    end = start + size

    def piece(block: Column) -> Column:
        first = F.greatest(start, block * block_tokens)
        drawn = F.when(block < blocks, F.pmod(block * stride + F.pmod(shift, F.greatest(blocks, F.lit(1))),
                                              F.greatest(blocks, F.lit(1)))).otherwise(block)
        return F.struct((drawn * block_tokens + first - block * block_tokens).alias("at"),
                        (F.least(end, (block + 1) * block_tokens) - first).alias("words"))

    return F.transform(F.sequence(F.floor(start / block_tokens), F.floor(F.greatest(start, end - 1) / block_tokens)), piece)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_tokens: int = 1024, shards: int = 16, seed: int = 7) -> DataFrame:
    """How many words each shard of the mix takes from each document.

    Returns one row per input row: ``doc_id``, ``size`` (words; null text has none), ``source_size``,
    ``target`` (of its source), ``taken`` (repeats counted, at most ``most`` times the size for whole ``most``) and
    ``by_shard``, the words of ``taken`` that go to each shard in turn. Documents are ordered by a hash of seed and id, so
    reruns agree. Rows that repeat an id count each; null sources form a source of their own. Every source gives its
    target, rounded to whole words. An empty table returns no rows.
    """
    rows = staged(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("place")), "mix-sizes")
    targets = staged(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, most), "mix-targets")
    spans = staged(shard_spans(targets, shard_quotas(targets, block_tokens, shards), block_tokens, shards, most),
                   "mix-quotas")
    lined = running_total(rows, ["source"], "place", "size", "start", ties=("doc_id", "size"))
    around = F.greatest("source_size", F.lit(1))
    pieces = drawn_pieces(F.col("start"), F.col("size"), F.col("source_size"), block_tokens,
                          F.xxhash64(F.lit(seed), F.col("source")))

    def taken(span: Column) -> Column:
        """Words of the document among those of the span, in which the source may come round several times."""
        first, last = span["start"] % around, span["stop"] % around
        before = lambda piece, end: F.greatest(F.lit(0), F.least(piece["words"], end - piece["at"]))
        rounds = F.floor(span["stop"] / around) - F.floor(span["start"] / around)
        return F.aggregate("pieces", (F.col("size") * rounds).cast("long"),
                           lambda words, piece: words + before(piece, last) - before(piece, first))

    return (lined.join(spans, F.col("source").eqNullSafe(F.col("of"))).withColumn("pieces", pieces)
            .withColumn("by_shard", F.transform("spans", taken))
            .select("doc_id", "size", "source_size", "target",
                    F.aggregate("by_shard", F.lit(0).cast("long"), lambda a, b: a + b).alias("taken"), "by_shard"))
