"""Store administration jobs: mirroring the warehouse and resetting a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamscore.operators.mirror import TableStore, mirror_to_store
from streamscore.operators.warehouse import Warehouse
from streamscore.session import ensure_settings, new_work_dir
from streamscore.sources.legacy import read_legacy


def mirror_warehouse(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Copy the warehouse below ``base`` into a second Parquet store, replacing what it holds."""
    ensure_settings(spark)
    store = TableStore(spark, target or new_work_dir(spark, "mirror"))
    return mirror_to_store(read_legacy(spark, base), store)


def reset_warehouse(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the tables below ``base`` into a warehouse, reset it, and report the four (zero) table counts.

    The reset starts a new table generation: empty tables, a new stream
    checkpoint folder, and ids numbered from their first value on the next load.
    """
    ensure_settings(spark)
    wh = Warehouse(spark, target or new_work_dir(spark, "warehouse")).create()
    wh.import_tables(read_legacy(spark, base))
    old_checkpoint = wh.checkpoint_path()
    wh.reset()
    if wh.checkpoint_path() == old_checkpoint:
        raise RuntimeError("reset did not start a new checkpoint")
    return wh.counts()
