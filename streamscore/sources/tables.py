"""Named input tables stored as Parquet files or folders below one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Envelope of a message as delivered by the bus.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

EXTRACT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named Parquet table below ``base``."""
    return spark.read.parquet(table_path(base, name))


def table_version(spark: SparkSession, base: str, name: str) -> str:
    """A short text that changes whenever a file of the table is added, removed or written anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(base, name))
    total = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return f"{int(total or 0) & (1 << 64) - 1:016x}"
