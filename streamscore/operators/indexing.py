"""Dense row numbers in a total order without moving all rows to one task.

Rows are range-partitioned and sorted within partitions; each row's index
within its partition comes from ``monotonically_increasing_id`` (whose low 33
bits count rows in the partition), and partition offsets come from a small table of
per-partition counts. The numbered frame is checkpointed first so both uses see
the same partitioning, even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def reliable_checkpoint(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage (later jobs never recompute ``df``, even when
    executors are lost) and is columnar, unlike row-serialized RDD checkpoints.
    The caller may remove the folder with ``drop_checkpoint`` when done.
    """
    from streamscore.session import new_work_dir
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_location(df: DataFrame) -> str | None:
    """The folder a frame returned by ``reliable_checkpoint`` was read from."""
    files = df.inputFiles()
    return files[0].rsplit("/", 1)[0] if files else None


def drop_checkpoint(spark, path: str | None) -> None:
    """Remove a folder written by ``reliable_checkpoint`` in this run."""
    if not path:
        return
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def literal_frame(spark, rows: list[tuple], schema) -> DataFrame:
    """A small frame of literal rows built inside the JVM (no Python workers).

    ``schema`` is a StructType or a DDL string such as ``"name string, n bigint"``.
    """
    from pyspark.sql import types as T
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    values = F.array(*[F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
                       for row in rows])
    return spark.range(1).select(F.inline(values))


def dense_index(df: DataFrame, order_by: list[str], name: str = "row_index", start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based (plus ``start``) position of each row in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    numbered = reliable_checkpoint(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    # One row per partition, so the window and the broadcast are small.
    earlier = F.sum("count").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (numbered.groupBy(F.shiftright("_mid", 33).alias("_pid")).count()
               .select("_pid", (F.coalesce(earlier, F.lit(0)) + start).alias("_offset")))
    return (numbered.join(F.broadcast(offsets), F.shiftright("_mid", 33) == F.col("_pid"))
            .withColumn(name, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint"))
            .drop("_mid", "_pid", "_offset"))
