"""Repairs of a warehouse: finishing events that a crash left half done, and keeping its keys and value checks."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, VALID, Contract
from streamscore.operators.indexing import reliable_checkpoint
from streamscore.operators.joins import bounded_broadcast
from streamscore.operators.loading import REPAIRED, add_dimensions, fact_rows, outcome_rows, partial_sums
from streamscore.operators.validate import score_and_check, validate_events
from streamscore.operators.warehouse import BATCH, Warehouse
from streamscore.sources.legacy import WarehouseTables

# Raw event ids of this loader start far above these; those of other stores are counted from one.
_OWN_IDS = 1 << 56


def finish_received(wh: Warehouse, prediction: Column, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Give every event that is still RECEIVED its final status, and the fact it lacks if it is valid.

    An event that has a fact becomes VALID; any other is judged by its stored text. Returns one row per event finished:
    ``raw_event_id, already_scored, processing_status, error_field, predicted_score, prediction_error`` (scores of new facts).
    Facts are written before outcomes, so a repair that dies is completed by the next one, which finds the facts written.
    Bytes that were not UTF-8 are judged by the text that landing made of them.
    """
    wh.refresh()
    facts = wh.read("fact_predictions")
    stuck = (wh.read("raw_landing").join(wh.read("raw_outcomes"), "raw_event_id", "left_anti")
             .select("raw_event_id", F.col("message_timestamp").alias("timestamp"), F.col(BATCH).alias("landed_in"),
                     F.col("event_payload_text").cast("binary").alias("value"))
             .join(facts.select("raw_event_id", F.lit(True).alias("scored")).distinct(), "raw_event_id", "left"))
    judged = score_and_check(validate_events(stuck, contract), prediction, contract)
    scored, stored = F.col("scored").isNotNull(), [f"stored_{f}" for f in contract.features]
    judged = reliable_checkpoint(judged.select(
        "raw_event_id", "timestamp", "landed_in", scored.alias("already_scored"),
        F.when(scored, F.lit(VALID)).otherwise(F.col("processing_status")).alias("processing_status"),
        F.when(~scored, F.col("error_field")).alias("error_field"), contract.country, contract.year, *stored,
        *[F.when(~scored, F.col(c)).alias(c) for c in ("actual_score", "predicted_score", "prediction_error")]), "repair")
    if judged.isEmpty():
        return _finished(judged)
    run = f"repair-{uuid.uuid4().hex[:12]}"
    key, now = F.concat("landed_in", F.lit(f"{REPAIRED}-{run}")), F.lit(datetime.now(timezone.utc)).cast("timestamp")
    missing = judged.where(~F.col("already_scored") & (F.col("processing_status") == VALID))
    add_dimensions(wh, missing, run, now, contract)
    own = F.when(F.col("raw_event_id") < _OWN_IDS, F.col("raw_event_id") + _OWN_IDS // 2).otherwise(F.col("raw_event_id"))
    wh.append(fact_rows(wh, missing, now, own, key, contract), "fact_predictions")
    # A batch writes its partial sums at once, so only those of batches without any are missing.
    summed = wh.read("live_partials").select(F.split_part(BATCH, F.lit(REPAIRED), F.lit(1)).alias("landed_in")).distinct()
    scores = (wh.read("fact_predictions").join(wh.read("dim_country").select("country_id", "country_name"), "country_id")
              .groupBy("raw_event_id").agg(*[F.first(c).alias(c) for c in (
                  "country_name", "actual_score", "predicted_score", "prediction_error")]))
    late = (judged.where("timestamp is not null").join(summed, "landed_in", "left_anti")
            .select("raw_event_id", "timestamp", "landed_in", "processing_status").join(scores, "raw_event_id", "left")
            .withColumnRenamed("country_name", contract.country))
    wh.append(partial_sums(late, key, contract), "live_partials")
    wh.append(outcome_rows(judged, key), "raw_outcomes")
    return _finished(judged)


def _finished(judged: DataFrame) -> DataFrame:
    return judged.select("raw_event_id", "already_scored", "processing_status", "error_field", "predicted_score",
                         "prediction_error")


def judge_facts(tables: WarehouseTables, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Every fact with ``breaches``, the names of the key and value checks it breaks, or null if it is accepted.

    Breaches are joined by commas in a fixed order. Of facts that share an event and break nothing else, the one with the
    lowest id is accepted and the others break ``fact_raw_event``. A missing value breaks its check.
    """
    def known(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.col(key).alias(f"_{key}")).distinct()

    def within(name: str, low: float, high: float | None = None) -> Column:
        value = F.col(name)
        return F.coalesce(value >= low if high is None else value.between(low, high), F.lit(False))

    facts = tables.facts
    for rows, key in ((known(tables.raw_log, "raw_event_id"), "raw_event_id"),
                      (bounded_broadcast(known(tables.country, "country_id")), "country_id"),
                      (bounded_broadcast(known(tables.date, "date_id")), "date_id")):
        facts = facts.join(rows, F.col(key) == F.col(f"_{key}"), "left")
    checks = {"orphan_raw": F.col("_raw_event_id").isNotNull(), "orphan_country": F.col("_country_id").isNotNull(),
              "orphan_date": F.col("_date_id").isNotNull(),
              "source_year": within("source_year", contract.min_year, contract.max_year),
              "actual_score": within("actual_score", 0, contract.max_target),
              "predicted_score": within("predicted_score", 0, contract.max_target),
              "prediction_error": within("prediction_error", 0)}
    broken = F.array_join(F.array_compact(F.array(*[F.when(~holds, F.lit(name)) for name, holds in checks.items()])), ",")
    judged = facts.withColumn("_broken", broken).select(*tables.facts.columns, F.nullif("_broken", F.lit("")).alias("breaches"))
    firsts = (judged.where("breaches is null").groupBy(F.col("raw_event_id").alias("_event"))
              .agg(F.min("prediction_id").alias("_first")))
    return (judged.join(firsts, F.col("raw_event_id") == F.col("_event"), "left")
            .withColumn("breaches", F.coalesce("breaches", F.when(F.col("prediction_id") != F.col("_first"), F.lit("fact_raw_event"))))
            .drop("_event", "_first"))
