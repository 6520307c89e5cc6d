"""Message sources: a Parquet message log or a Kafka topic, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.sources.tables import MESSAGE_SCHEMA, read_table

POSITION = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, base: str, name: str = "event_messages") -> DataFrame:
    """The message log as a batch DataFrame with the envelope columns.

    Validation is CPU-heavy per row, so a log stored in fewer splits than the
    cluster has cores is spread round-robin first; large logs already scan in
    many splits and are left as they are.
    """
    df = read_table(spark, base, name).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA])
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df



def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting: str = "latest", options: dict | None = None) -> DataFrame:
    """A Kafka subscription projected to the same envelope (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA])
