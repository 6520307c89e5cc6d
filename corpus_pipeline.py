"""The corpus pipeline: from all documents to training shards, one stage after the other.

Each stage takes the session, the documents that the stage before it kept and the folder of the tables, and returns a
DataFrame. Stages are written as Parquet in the shared checkpoint folder and read back, so a lost executor never
repeats an earlier stage.

Ids may be missing or shared, so decisions are made and joined back under a hash of the whole row. Rows that are equal in
every column are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm import decontamination, mixing, quality, sharding, simhash
from streamscore.llm.common import staged
from streamscore.sources.tables import read_table

# Columns of the documents table, in order; stages drop any others.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with ``row``, the hash that stands for them."""
    return docs.select(*COLUMNS, F.xxhash64(*COLUMNS, *[F.col(c).isNull() for c in COLUMNS]).alias("row"))


def _as_ids(keyed: DataFrame) -> DataFrame:
    """Rows known to an operator by their hash instead of their id."""
    return keyed.drop("doc_id").withColumnRenamed("row", "doc_id")


def _chosen(keyed: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` names."""
    return keyed.join(decisions.select(F.col("doc_id").alias("row")), "row", "left_semi").select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. A label holds for every document with its id."""
    keyed = _keyed(docs)
    labels = read_table(spark, sf_dir, "labels").join(keyed.select("doc_id", "row"), "doc_id")
    return _chosen(keyed, quality.score_quality(_as_ids(keyed), _as_ids(labels)).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of rows that are equal."""
    keyed = _keyed(docs)
    grouped = simhash.near_duplicates(_as_ids(keyed), shingle=3, radius=2)
    named = grouped.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return keyed.join(named, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark phrases make up a twentieth or more."""
    keyed = _keyed(docs)
    judged = decontamination.decontaminate(_as_ids(keyed), read_table(spark, sf_dir, "benchmark"))
    return _chosen(keyed, judged.where("not contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources near their target weights.

    A document occurs as often as the words taken from it fill it. A hash of the row settles the fraction that is left, so
    that the fractions of many documents add up; equal rows occur as often as the mean of them.
    """
    keyed = _keyed(docs)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "row"), F.lit(1 << 20)) / (1 << 20)
    taken = (mixing.mix_sources(_as_ids(keyed)).groupBy(F.col("doc_id").alias("row"))
             .agg(F.avg(F.col("taken") / F.greatest("size", F.lit(1))).alias("times"))
             .select("row", F.floor(F.col("times") + chance).cast("int").alias("copies")).where("copies > 0"))
    return (keyed.join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*COLUMNS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix to 16 shards of nearly equal bytes: ``doc_id, size, text_crc32, shard, slot``."""
    return sharding.shard_documents(docs)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each_group), ("decontamination", drop_contaminated),
          ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
