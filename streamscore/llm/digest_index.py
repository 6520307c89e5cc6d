"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest. A new batch is reduced to one row per digest, tested
by a sort-merge anti-join that reads the index in place, and its unseen digests are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.common import staged, text_of
from streamscore.operators.layers import file_system


class DigestIndex:
    """Digests seen so far, stored below ``path``; reopening the same path continues the index.

    ``buckets`` is fixed when the index is created; opening it with another number fails. Choose it so that one bucket of
    the final index sorts in memory.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        marker, fs = file_system(spark, f"{path}/_buckets/{buckets}")
        if fs.exists(marker.getParent()) and not fs.exists(marker):
            raise ValueError(f"the digest index at {path} has another number of buckets than {buckets}")
        fs.mkdirs(marker)
        # One catalog entry for an index, however often it is opened.
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate ``documents`` against the index and within themselves, then append what is new.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the document that stays for this text),
        ``group_size`` (rows of this batch with the text), ``kept`` and ``text_sha256``. Of equal new texts the
        largest id stays; a text that an earlier batch brought keeps that batch's document. The index knows a batch by its
        documents, so one that is added again after a failure keeps the same documents as before. A null text
        counts as empty, null ids lose to any other, and of rows that repeat both id and text one is kept. Other
        columns are ignored; an empty batch returns no rows.
        """
        rows = staged(documents.select(F.col(id_col).cast("long").alias("doc_id"),
                                       F.unhex(F.sha2(text_of(text_col), 256)).alias("digest"))
                      .withColumn("row", F.monotonically_increasing_id()), "digests")
        content = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("doc_id", "digest").cast("decimal(38,0)"))).first()
        batch_key = hashlib.sha256(repr(tuple(content)).encode()).hexdigest()[:24]
        batch = staged(rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                                  F.count(F.lit(1)).alias("group_size")), "digest-groups")
        fresh = staged(batch.join(self.rows().hint("merge"), "digest", "left_anti")
                       .select("digest", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row")),
                       "new-digests")
        own = F.when(F.col("batch") == batch_key, F.col("last.row"))
        known = staged(batch.join(fresh, "digest", "left_anti").join(self.rows().hint("merge"), "digest")
                       .select("digest", "keep_id", own.alias("keep_row")), "known-digests")
        (fresh.select("digest", "keep_id", F.lit(batch_key).alias("batch")).repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        decided = fresh.unionByName(known).join(batch.select("digest", "group_size"), "digest")
        return (rows.join(staged(decided, "digest-decisions"), "digest")
                .select("doc_id", "keep_id", "group_size",
                        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256")))
