"""Jobs over the message log: parsing, validation, scoring and warehouse loads.

Validation is row-local, so these jobs validate first and only then make
positions distinct: the shuffle that removes re-delivered copies carries a few
small columns instead of the message bytes. A re-delivered row is an exact
copy, so its derived columns are equal too and ``distinct()`` over them keeps
one row per position as a hash aggregate. Where a filter on the computed
status follows, positions are deduplicated by key instead: a filter on a
grouping column would be pushed below the aggregate and Catalyst would inline
the long status expression into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, VALID
from streamscore.functions.expressions import rounded_mean
from streamscore.operators import validate as V
from streamscore.operators.loading import process_batch
from streamscore.operators.reports import share_of_total
from streamscore.operators.scoring import load_weights
from streamscore.operators.warehouse import Warehouse, scored_messages
from streamscore.session import ensure_settings, new_work_dir
from streamscore.sources.messages import POSITION, read_messages
from streamscore.sources.tables import read_table, table_version

C = DEFAULT_CONTRACT


def _messages(spark: SparkSession, base: str) -> DataFrame:
    ensure_settings(spark)
    return read_messages(spark, base)


def checked_messages(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    weights = load_weights(read_table(spark, base, "score_models"), model_id)
    return V.score_and_check(V.validate_events(_messages(spark, base), C), weights.prediction(), C)


def parse_events(spark: SparkSession, base: str) -> DataFrame:
    """Per position: whether the value is one strict JSON document, and its kind."""
    return V.parse_events(_messages(spark, base)).select(*POSITION, "parsed", "json_kind") \
        .distinct()


def missing_event_fields(spark: SparkSession, base: str) -> DataFrame:
    """Per parsed position: absent contract fields in contract order."""
    parsed = V.missing_fields(V.parse_events(_messages(spark, base)), C)
    return parsed.filter("parsed").select(*POSITION, "missing").distinct()


def _steps(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_events(_messages(spark, base), C)


def event_type_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per parsed object holding all contract fields: the first wrongly typed field, or null.

    The filter follows an aggregate, below which it can't be pushed: in the scan it would parse each message many times over.
    """
    v = V.missing_fields(_steps(spark, base), C)
    complete = F.col("parsed") & (F.size("missing") == 0)
    bad = F.when(F.col("processing_status") == "INVALID_SCHEMA", F.col("error_field"))
    return (v.select(*POSITION, bad.alias("bad_field"), complete.alias("complete")).groupBy(*POSITION, "bad_field")
            .agg(F.max("complete").alias("complete")).where("complete").drop("complete"))


def event_value_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per well-typed event: the first out-of-range field, or null."""
    statuses = _steps(spark, base).select(*POSITION, "processing_status", "error_field").dropDuplicates(POSITION)
    typed = statuses.filter(F.col("processing_status").isin(VALID, "INVALID_VALUES"))
    bad = F.when(F.col("processing_status") == "INVALID_VALUES", F.col("error_field"))
    return typed.select(*POSITION, bad.alias("bad_field"))


def validate_events(spark: SparkSession, base: str) -> DataFrame:
    """Per position: validation status and failing field, first failure winning."""
    return _steps(spark, base).select(*POSITION, "processing_status", "error_field").distinct()


def route_events(spark: SparkSession, base: str, rejected_path: str | None = None) -> DataFrame:
    """The valid branch with typed values; the rejected branch is written with its reasons."""
    per_position = _steps(spark, base).select(
        *POSITION, "processing_status", "error_field", C.country, C.year, *C.numbers).dropDuplicates(POSITION)
    valid, rejected = V.route(per_position, C)
    target = rejected_path or f"{new_work_dir(spark, 'route')}/rejected"
    rejected.select(*POSITION, "processing_status", "error_field").write.mode("overwrite").parquet(target)
    return valid.select(*POSITION, C.country, C.year, *C.numbers)


def check_storable(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Per position: final status once unstorable valid events become PREDICTION_ERROR."""
    return checked_messages(spark, base, model_id).select(*POSITION, "processing_status", "error_field") \
        .distinct()


def rejection_summary(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Positions per (final status, failing field) with their share of all positions."""
    statuses = check_storable(spark, base, model_id)
    counts = statuses.groupBy("processing_status", "error_field").agg(F.count(F.lit(1)).alias("messages"))
    return share_of_total(counts, "messages", "share").orderBy(F.desc("messages"), "processing_status",
                                                               "error_field")


def country_error_ranking_from_events(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Validate and score every message, then rank countries by predictions and mean error.

    Only VALID rows carry stored scores. They are kept by conditional
    aggregation rather than a filter: a filter on the long status expression
    would be pushed into the scan and inlined there.
    """
    per_position = checked_messages(spark, base, model_id).select(
        *POSITION, "processing_status", F.col(C.country).alias("country_name"), "actual_score",
        "predicted_score", "prediction_error").distinct()
    return rank_countries(per_position)


def rank_countries(scored: DataFrame) -> DataFrame:
    """Count and three 4-place means per exact country name of VALID rows, busiest first."""
    valid = F.col("processing_status") == VALID
    ranked = scored.groupBy(F.when(valid, F.col("country_name")).alias("country_name")).agg(
        F.count_if(valid).alias("total_predictions"),
        rounded_mean(F.col("actual_score")).alias("avg_actual_score"),
        rounded_mean(F.col("predicted_score")).alias("avg_predicted_score"),
        rounded_mean(F.col("prediction_error")).alias("avg_prediction_error"))
    return ranked.filter(F.col("total_predictions") > 0) \
        .orderBy(F.desc("total_predictions"), F.desc("avg_prediction_error"), "country_name")


# --- warehouse loads ---------------------------------------------------------

def load_warehouse(spark: SparkSession, base: str, model_id: int = 1, seed: bool = True,
                   root: str | None = None, key: str | None = None, land_only: bool = False) -> Warehouse:
    """Load every message of the log in one batch, into a new warehouse or the one at ``root``.

    The batch key defaults to one derived from the log's files, their sizes and times of change: loading the same files
    again replaces their batch, loading others adds to it, also where they took over the names of earlier ones.
    """
    ensure_settings(spark)
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse")).create()
    if seed:
        wh.seed_dimensions(read_table(spark, base, "country_dim"), read_table(spark, base, "date_dim"))
    weights = load_weights(read_table(spark, base, "score_models"), model_id)
    process_batch(wh, read_messages(spark, base), key or f"load-{table_version(spark, base, 'event_messages')}",
                  weights.prediction(), C, land_only=land_only)
    return wh


def score_events_batch(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Land, validate, score and load all messages; one row per position as stored."""
    return scored_messages(load_warehouse(spark, base, model_id))


def land_raw_events(spark: SparkSession, base: str) -> DataFrame:
    """Every position landed verbatim with its id, before validation."""
    wh = load_warehouse(spark, base, land_only=True)
    return wh.read("raw_landing").select(
        "raw_event_id", "kafka_topic", "kafka_partition", "kafka_offset", "event_payload_text",
        F.col("event_payload").isNotNull().alias("has_payload"), F.lit("RECEIVED").alias("processing_status"),
        "received_at")


def record_outcomes(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """The final status, field, reason and time of each landed position."""
    raw = load_warehouse(spark, base, model_id).raw_log()
    return raw.select("kafka_topic", "kafka_partition", "kafka_offset", "processing_status", "error_field",
                      "error_message", "processed_at")


def upsert_countries(spark: SparkSession, base: str) -> DataFrame:
    """The country dimension after loading: existing rows kept, new names flagged."""
    dim = load_warehouse(spark, base).read("dim_country")
    return dim.select("country_id", "country_name", (F.col("batch_key") != "seed").alias("is_new"),
                      F.col("created_at").cast("timestamp_ntz").alias("created_at"))


def upsert_dates(spark: SparkSession, base: str) -> DataFrame:
    """The date dimension after loading: one row per survey year."""
    dim = load_warehouse(spark, base).read("dim_date")
    return dim.select("date_id", "full_date", "year", "month", "day", "quarter", "month_name",
                      (F.col("batch_key") != "seed").alias("is_new"))


def load_facts(spark: SparkSession, base: str) -> DataFrame:
    """The facts loaded for VALID positions, with their message position."""
    wh = load_warehouse(spark, base)
    landing = wh.read("raw_landing").select("raw_event_id", "kafka_topic", "kafka_partition", "kafka_offset")
    facts = wh.read("fact_predictions")
    return facts.join(landing, "raw_event_id").select(
        "kafka_topic", "kafka_partition", "kafka_offset", "country_id", "date_id", "source_year",
        *C.features, "actual_score", "predicted_score", "prediction_error", "prediction_timestamp")


def daily_load(spark: SparkSession, base: str, model_id: int = 1, corrected_model_id: int = 2, root: str | None = None) -> DataFrame:
    """Load the log in one run per UTC day, oldest first, then load the first day again with a corrected model.

    Each day is a batch of its own, so the repeated run replaces that day's outcomes and facts and leaves the others.
    Returns every message with its day, the model that scored it, and what the warehouse holds for it.
    """
    ensure_settings(spark)
    wh = Warehouse(spark, root or new_work_dir(spark, "daily")).create()
    log, models = read_messages(spark, base), read_table(spark, base, "score_models")
    day = F.to_date("timestamp")
    days = [r.day for r in log.select(day.alias("day")).distinct().orderBy("day").collect()]
    for run, model in [*((d, model_id) for d in days), *((d, corrected_model_id) for d in days[:1])]:
        start, end = (F.date_add(F.lit(run), n).cast("timestamp") for n in (0, 1))
        # Bounds on the stored time let the scan skip what holds other days only.
        messages = log.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        process_batch(wh, messages, f"day-{run}", load_weights(models, model).prediction(), C)
    loaded = wh.read("raw_landing").select("raw_event_id", F.to_date("message_timestamp").alias("load_date"))
    corrected = F.col("load_date") == F.lit(days[0] if days else None).cast("date")
    countries = wh.read("fact_predictions").select("raw_event_id", "country_id")
    return (scored_messages(wh).join(loaded, "raw_event_id").join(countries, "raw_event_id", "left").select(
        *POSITION, "load_date", F.when(corrected, corrected_model_id).otherwise(model_id).cast("bigint").alias("model_id"),
        "raw_event_id", "processing_status", "error_field", "country_id", "country_name", "source_year",
        "actual_score", "predicted_score", "prediction_error"))
