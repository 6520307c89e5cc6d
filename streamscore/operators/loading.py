"""Loading batches of messages into the score warehouse: land, validate, score, load.

A batch is parsed and validated once and written to a staging table; every warehouse table is filled from that. Messages
are landed before anything that depends on a model runs, so a failing model leaves them RECEIVED.
"""

from __future__ import annotations

from datetime import datetime, timezone
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, VALID, Contract
from streamscore.functions.expressions import year_to_date
from streamscore.operators.indexing import (checkpoint_location, dense_index, drop_checkpoint,
                                            literal_frame, reliable_checkpoint)
from streamscore.operators.validate import reason_text, score_and_check, validate_events
from streamscore.operators.warehouse import BATCH, SCHEMAS, Warehouse

# raw_event_id: a code above the low 40 bits of the offset.
_OFFSET_BITS = 40
_MAX_CODE = 1 << (63 - _OFFSET_BITS)
# Messages that one task validates at most.
_TASK_ROWS = 100_000
# Follows a batch's key in the keys of what repairs add to it.
REPAIRED = "+repaired"


def with_raw_event_ids(wh: Warehouse, messages: DataFrame, key: str) -> DataFrame:
    """Add ``raw_event_id``, registering topic partitions not met before after the known ones.

    The registry has one row per stretch of 2^40 offsets of a topic's partition, so it is as small as the broker's own metadata.
    """
    source = ["topic", "partition", "stretch"]
    placed = messages.withColumn("stretch", F.shiftright(F.col("offset").cast("bigint"), _OFFSET_BITS))
    known = wh.read("topic_codes")
    new = placed.select(*source).distinct().join(known.select(*source), source, "left_anti").orderBy(*source).collect()
    if new:
        # Codes start high enough that packed ids never meet sequential ones.
        top = known.agg(F.max("topic_code")).first()[0] or 1 << 16
        if top + len(new) >= _MAX_CODE:
            raise ValueError("too many topic partitions for the raw_event_id layout")
        rows = [(*r, top + 1 + i, key) for i, r in enumerate(new)]
        wh.append(literal_frame(wh.spark, rows, SCHEMAS["topic_codes"]), "topic_codes")
    low = F.col("offset").cast("bigint").bitwiseAND(F.lit((1 << _OFFSET_BITS) - 1))
    return (placed.join(wh.read("topic_codes").select(*source, "topic_code"), source)
            .withColumn("raw_event_id", F.shiftleft("topic_code", _OFFSET_BITS) + low).drop("topic_code", "stretch"))


def _spread(messages: DataFrame) -> DataFrame:
    """Number messages with ids as ``row`` and deal them evenly over tasks, a few for each core.

    Validation costs most of a load, and the messages of one day or file lie together in few splits of a log.
    """
    rows, cores = messages.count(), messages.sparkSession.sparkContext.defaultParallelism
    tasks = max(ceil(rows / _TASK_ROWS), min(ceil(rows / 1000), 3 * cores), 1)
    return messages.withColumn("row", F.monotonically_increasing_id()).repartition(tasks, "raw_event_id")


def _repeats(wh: Warehouse, batch: DataFrame, key: str) -> DataFrame | None:
    """Ids of a staged batch that come more than once, with the row to keep: -1 for messages that another batch has landed.

    Copies and landed messages are found by id alone, so message texts are never shuffled for it. Landed ids are restricted
    to the batch's offsets, a filter with which the scan skips files of older messages.
    """
    bounds = batch.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if bounds["low"] is None:
        return None
    copies = (batch.groupBy("raw_event_id").agg(F.min("row").alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("raw_event_id", "keep"))
    landed = (wh.read("raw_landing").where((F.col(BATCH) != key) & F.col("kafka_offset").between(bounds["low"], bounds["high"]))
              .join(batch, "raw_event_id", "left_semi").select("raw_event_id", F.lit(-1).cast("bigint").alias("keep")))
    repeats = copies.unionByName(landed).groupBy(F.col("raw_event_id").alias("repeated")).agg(F.min("keep").alias("keep"))
    return reliable_checkpoint(repeats, "batch-repeats")


def _without_repeats(batch: DataFrame, repeats: DataFrame | None) -> DataFrame:
    """One row per message of a staged batch, and none that another batch has landed."""
    if repeats is None or repeats.isEmpty():
        return batch
    return (batch.join(repeats, F.col("raw_event_id") == F.col("repeated"), "left")
            .where("keep is null or keep = row").drop("repeated", "keep"))


def _new_members(valid: DataFrame, existing: DataFrame, key_col: str, id_col: str, name_col: str) -> DataFrame | None:
    """Distinct keys of accepted facts that a dimension lacks, numbered after its highest id; None if it lacks none."""
    keys = valid.select(F.col(key_col).alias(name_col)).distinct()
    new = keys.join(existing.select(name_col), name_col, "left_anti")
    if new.isEmpty():
        return None
    top = existing.agg(F.max(id_col).alias("m")).collect()[0]["m"]
    return dense_index(new, [name_col], id_col, start=0 if top is None else int(top) + 1, partitions=8)


def add_dimensions(wh: Warehouse, valid: DataFrame, key: str, now: Column, contract: Contract = DEFAULT_CONTRACT) -> None:
    """Add the countries and dates of accepted facts that the dimensions lack; existing rows keep ids and times."""
    countries = _new_members(valid, wh.read("dim_country"), contract.country, "country_id", "country_name")
    if countries is not None:
        wh.append(countries.withColumn("created_at", now).withColumn(BATCH, F.lit(key)), "dim_country")
        drop_checkpoint(wh.spark, checkpoint_location(countries))
    years = _new_members(valid, wh.read("dim_date"), contract.year, "date_id", "year")
    if years is not None:
        parts = {name: column for name, column in year_to_date(F.col("year")).items() if name != "date_id"}
        wh.append(years.select("date_id", *[column.alias(name) for name, column in parts.items()],
                               now.alias("created_at"), F.lit(key).alias(BATCH)), "dim_date")
        drop_checkpoint(wh.spark, checkpoint_location(years))


def fact_rows(wh: Warehouse, valid: DataFrame, now: Column, prediction_id: Column, batch_key: Column,
              contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Accepted events as rows of the fact table, with the keys of their country and date."""
    countries = wh.read("dim_country").select("country_id", F.col("country_name").alias("_name"))
    dates = wh.read("dim_date").select("date_id", F.col("year").alias("_year"))
    return (valid.join(countries, F.col(contract.country) == F.col("_name")).join(dates, F.col(contract.year) == F.col("_year"))
            .select(prediction_id.alias("prediction_id"), "raw_event_id", "country_id", "date_id",
                    *[F.col(f"stored_{f}").alias(f) for f in contract.features],
                    "actual_score", "predicted_score", "prediction_error", now.alias("prediction_timestamp"),
                    F.col(contract.year).alias("source_year"), batch_key.alias(BATCH)))


def partial_sums(checked: DataFrame, batch_key: Column, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Counts and exact score sums of judged messages per status, country and minute of message time."""
    accepted = F.col("processing_status") == VALID
    sums = {"actual_score": "sum_actual", "predicted_score": "sum_predicted", "prediction_error": "sum_error"}
    return checked.groupBy(
        "processing_status", F.when(accepted, F.col(contract.country)).alias("country_name"),
        F.date_trunc("minute", F.col("timestamp")).alias("window_start"), batch_key.alias(BATCH)).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(F.when(accepted, F.col(c))).cast("decimal(17,3)").alias(name) for c, name in sums.items()])


def outcome_rows(checked: DataFrame, batch_key: Column) -> DataFrame:
    """The final status of judged messages as rows of the outcome table."""
    return checked.select(
        "raw_event_id", "processing_status", "error_field",
        reason_text(F.col("processing_status"), F.col("error_field")).alias("error_message"),
        F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("processed_at"), batch_key.alias(BATCH))


def process_batch(wh: Warehouse, messages: DataFrame, key: str, prediction: Column,
                  contract: Contract = DEFAULT_CONTRACT, now: datetime | None = None,
                  prepare=None, land_only: bool = False) -> None:
    """Land, validate, score and load one batch of messages under ``key``.

    ``prediction`` is a column over the contract's double features (for a
    linear model, plain arithmetic). ``prepare`` may add columns it needs,
    such as an ML model's output, to the validated frame. Running the same
    key again replaces the earlier attempt's rows, so retries add nothing.
    ``land_only`` stops after the landing write, leaving the messages RECEIVED
    (what a crash between landing and outcome leaves behind).

    If a compaction switches layers meanwhile, the batch is loaded again into the new ones.
    """
    while True:
        layers = wh.refresh().layers
        _load(wh, messages, key, prediction, contract, now, prepare, land_only)
        if wh.refresh().layers == layers:
            return


def _load(wh: Warehouse, messages: DataFrame, key: str, prediction: Column, contract: Contract, now: datetime | None,
          prepare, land_only: bool) -> None:
    now = now or datetime.now(timezone.utc)
    now_col = F.lit(now if now.tzinfo else now.replace(tzinfo=timezone.utc)).cast("timestamp")
    batch_key = F.lit(key)
    # Staged as Parquet in the shared checkpoint folder, which survives lost executors.
    batch = reliable_checkpoint(validate_events(_spread(with_raw_event_ids(wh, messages, key)), contract).select(
        "raw_event_id", "row", "topic", "partition", "offset", "timestamp",
        F.coalesce(F.make_valid_utf8(F.col("value").cast("string")), F.lit("")).alias("event_payload_text"),
        F.when(F.col("parsed"), F.to_json("doc")).alias("event_payload"),
        "processing_status", "error_field", contract.country, contract.year, *contract.numbers), "batch-messages")
    repeats = _repeats(wh, batch, key)
    fresh = _without_repeats(batch, repeats)
    stages = [batch] if repeats is None else [batch, repeats]
    # 1. landing, before anything that can fail on a message
    wh.write(fresh.select(
        "raw_event_id", F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("message_timestamp"),
        "event_payload_text", "event_payload", now_col.alias("received_at"), batch_key.alias(BATCH)), "raw_landing")
    if land_only:
        for stage in stages:
            drop_checkpoint(wh.spark, checkpoint_location(stage))
        return
    validated = fresh.drop("topic", "partition", "offset", "event_payload_text", "event_payload", "row")
    if prepare is not None:
        validated = prepare(validated)
    checked = reliable_checkpoint(score_and_check(validated, prediction, contract).select(
        "raw_event_id", "timestamp", "processing_status", "error_field", contract.country, contract.year,
        *[f"stored_{f}" for f in contract.features], "actual_score", "predicted_score", "prediction_error"),
        "batch-scores")
    valid = checked.filter(F.col("processing_status") == VALID)
    # 2. dimensions from accepted facts only
    add_dimensions(wh, valid, key, now_col, contract)
    # 3. facts
    wh.replace_batch(fact_rows(wh, valid, now_col, F.col("raw_event_id"), batch_key, contract), "fact_predictions", key)
    wh.replace_batch(partial_sums(checked, batch_key, contract), "live_partials", key)
    # 4. outcomes last: VALID only once its fact exists
    wh.write(outcome_rows(checked, batch_key), "raw_outcomes")
    for repair in wh.batches("raw_outcomes", key + REPAIRED):  # This run has judged anew what a repair had finished.
        for name in ("fact_predictions", "live_partials", "raw_outcomes"):
            wh.replace_batch(wh.read(name).limit(0), name, repair)
    for stage in (checked, *stages):
        drop_checkpoint(wh.spark, checkpoint_location(stage))
