"""Jobs that bring the legacy warehouse into order: keeping its keys and finishing what crashes left behind."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT
from streamscore.operators.indexing import reliable_checkpoint
from streamscore.operators.repair import finish_received, judge_facts
from streamscore.operators.scoring import load_weights
from streamscore.operators.warehouse import Warehouse
from streamscore.session import ensure_settings, new_work_dir
from streamscore.sources.legacy import read_legacy
from streamscore.sources.tables import read_table


def quarantine_facts(spark: SparkSession, base: str, root: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Move the legacy tables into a warehouse that holds only facts which keep its keys and value checks.

    The other facts are written to ``quarantine`` with the checks they break. Returns one row per fact.
    """
    ensure_settings(spark)
    tables = read_legacy(spark, base)
    judged = reliable_checkpoint(judge_facts(tables, DEFAULT_CONTRACT), "judged-facts")
    accepted = judged.where("breaches is null").drop("breaches")
    Warehouse(spark, root or new_work_dir(spark, "warehouse")).create().import_tables(replace(tables, facts=accepted))
    judged.where("breaches is not null").write.mode("overwrite").parquet(quarantine or new_work_dir(spark, "quarantine"))
    return judged.select("prediction_id", "raw_event_id", F.col("breaches").isNull().alias("accepted"), "breaches")


def recover_stuck_events(spark: SparkSession, base: str, model_id: int = 1, root: str | None = None) -> DataFrame:
    """Finish the events that a crash left in RECEIVED: status, reason, time, and the prediction that valid ones lack.

    Without ``root``, the legacy tables are first loaded into a new warehouse; with it, the warehouse there is repaired in
    place. Returns the events finished, none if there were none.
    """
    ensure_settings(spark)
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse")).create()
    if root is None:
        wh.import_tables(read_legacy(spark, base))
    weights = load_weights(read_table(spark, base, "score_models"), model_id)
    return finish_received(wh, weights.prediction())
