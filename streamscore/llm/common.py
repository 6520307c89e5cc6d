"""Helpers the corpus operators share: word rules, staged tables, running totals without hot tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.operators.indexing import reliable_checkpoint as staged

__all__ = ["WORD", "ascii_lower", "paired_blocks", "running_total", "staged", "text_of", "word_count"]

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Slices per key that a running total is built from; a slice of the busiest key is what one task sorts.
_SLICE_BITS = 12


def text_of(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def running_total(rows: DataFrame, keys: list[str], order: str, value: str, name: str,
                  ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that precede each row within its keys.

    ``order`` is a 64-bit hash. Its leading bits cut each key into slices whose sums are added up first, so
    a key with a large share of all rows is sorted by many tasks instead of one. ``ties`` order equal hashes.
    """
    sliced = rows.withColumn("_slice", F.shiftrightunsigned(F.col(order), 64 - _SLICE_BITS))
    before = W.partitionBy(*keys).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    sums = (sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_sum"))
            .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_slice").alias("_key_slice"),
                    F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    condition = F.col("_slice") == F.col("_key_slice")
    for key in keys:
        condition = condition & F.col(key).eqNullSafe(F.col(f"_key_{key}"))
    within = (W.partitionBy(*keys, "_slice").orderBy(order, *ties)
              .rowsBetween(W.unboundedPreceding, -1))
    return (sliced.join(sums, condition)
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_slice", "_key_slice", "_before", *[f"_key_{k}" for k in keys]))


def paired_blocks(left: DataFrame, right: DataFrame, left_blocks: int, right_blocks: int):
    """Co-groups in which every block of ``left`` meets every block of ``right``, each held by one task at a time.

    Rows are dealt to blocks by a hash of their ``row`` column, which should tell them apart.
    """

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # New column references, since both tables may stem from one.
        return (rows.select(*[F.col(c).alias(c) for c in rows.columns])
                .withColumn(own, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    return (dealt(left, "_left", left_blocks, "_right", right_blocks).groupBy("_left", "_right")
            .cogroup(dealt(right, "_right", right_blocks, "_left", left_blocks).groupBy("_left", "_right")))
