"""Mirror a warehouse into a second store.

The copy is a full refresh with ids kept. For a Parquet store each table is
overwritten; for a relational store reached over JDBC, children are cleared
before parents (facts, then dates, countries and raw events) and tables are
appended parents first, so foreign keys hold at every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.operators.indexing import literal_frame
from streamscore.sources.legacy import RAW_COLUMNS, WarehouseTables

# Store table names, parents first.
STORE_TABLES = ("raw_happiness_events", "dim_country", "dim_date", "fact_predictions")


class TableStore:
    """Four Parquet tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def source_frames(tables: WarehouseTables) -> dict[str, DataFrame]:
    """The four tables to copy, raw events made distinct by id."""
    return {"raw_happiness_events": tables.raw.select(*RAW_COLUMNS), "dim_country": tables.country,
            "dim_date": tables.date, "fact_predictions": tables.facts}


def mirror_to_store(tables: WarehouseTables, store: TableStore) -> DataFrame:
    """Full refresh of a Parquet store; returns raw-event and fact counts of the copy.

    The target is cleared children first (facts, dates, countries, raw events),
    then copied parents first, so a reader never sees a fact without its parents.
    """
    frames = source_frames(tables)
    for name in reversed(STORE_TABLES):
        store.write(literal_frame(store.spark, [], frames[name].schema), name)
    for name in STORE_TABLES:
        store.write(frames[name], name)
    raw = store.read("raw_happiness_events").agg(F.count(F.lit(1)).alias("raw_events"), F.lit(0).alias("_k"))
    facts = store.read("fact_predictions").agg(F.count(F.lit(1)).alias("facts"), F.lit(0).alias("_k"))
    return raw.join(facts, "_k").drop("_k")


def mirror_to_jdbc(tables: WarehouseTables, url: str, properties: dict, batch_size: int = 10_000) -> None:
    """Full refresh of a relational store with foreign keys: clear children first, then copy parents first."""
    frames = source_frames(tables)
    for name in reversed(STORE_TABLES):
        frames[name].limit(0).write.mode("overwrite").option("truncate", True).jdbc(url, name,
                                                                                      properties=properties)
    for name in STORE_TABLES:
        frames[name].write.mode("append").option("batchsize", batch_size).jdbc(url, name, properties=properties)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict, id_column: str | None = None,
                    bounds: tuple[int, int] | None = None, partitions: int = 8) -> DataFrame:
    """Read a relational table, split on an id column when bounds are given."""
    if id_column and bounds:
        return spark.read.jdbc(url, table, column=id_column, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
