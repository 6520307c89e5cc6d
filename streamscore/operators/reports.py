"""Warehouse reports: lineage views, KPIs, quality measures and rankings.

They take the four warehouse tables (raw events, country and date
dimensions, facts) as DataFrames, so the same code reads the legacy store or
the tables this library loads. Aggregates use partial (map-side) aggregation;
dimensions are broadcast after their size is measured; the raw-to-fact join is
the only large join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, STATUSES, VALID, Contract
from streamscore.functions.expressions import (absolute_error, error_band, exact_mean, percentage,
                                               rounded_mean, time_bucket)
from streamscore.operators.joins import bounded_broadcast, row_fingerprint
from streamscore.sources.legacy import RAW_COLUMNS, WarehouseTables

FEATURES = list(DEFAULT_CONTRACT.features)
SCORES = ["actual_score", "predicted_score", "prediction_error"]
OFFSET_RANGE_BITS = 12  # Offsets that differ only in so many low bits are searched for gaps together.


# --- lineage views -----------------------------------------------------------

def raw_event_view(tables: WarehouseTables) -> DataFrame:
    """All ten raw-log columns, one row per raw event."""
    return tables.raw_columns(*RAW_COLUMNS)


def prediction_details(tables: WarehouseTables, payload: bool = False) -> DataFrame:
    """Facts joined to their raw event, country and date (17 columns, 18 with ``payload``).

    Facts lacking any of the three are left out; repeated raw rows match once.
    """
    text = ["event_payload"] if payload else []  # asked for only where shown: it is most of the raw log
    raw = tables.raw_columns("raw_event_id", "processing_status", *text)
    country = bounded_broadcast(tables.country.select("country_id", "country_name"))
    date = bounded_broadcast(tables.date.select("date_id", "full_date", F.col("year").alias("prediction_year")))
    joined = (tables.facts.join(raw, "raw_event_id")
              .join(country, "country_id")
              .join(date, "date_id"))
    return joined.select(
        "prediction_id", "raw_event_id", "country_name", "full_date", "prediction_year", "source_year",
        *FEATURES, *SCORES, F.col("prediction_timestamp").cast("timestamp_ntz").alias("prediction_timestamp"),
        "processing_status", *text)


def predictions_detail(details: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Report-ready detail: lineage without payload, absolute error of stored scores, error band."""
    return details.select(
        "prediction_id", "raw_event_id", "country_name", "full_date", "prediction_year", "source_year",
        *FEATURES, *SCORES,
        absolute_error(F.col("actual_score"), F.col("predicted_score")).alias("absolute_error"),
        error_band(F.col("prediction_error"), contract).alias("error_band"),
        "prediction_timestamp", "processing_status")


def slice_predictions(detail: DataFrame, years: Iterable[int] = (), countries: Iterable[str] = (),
                      bands: Iterable[str] = (), statuses: Iterable[str] = ()) -> DataFrame:
    """Keep detail rows matching every non-empty slicer; an empty set filters nothing."""
    out = detail
    for column, values in (("source_year", years), ("country_name", countries),
                           ("error_band", bands), ("processing_status", statuses)):
        values = list(values)
        if values:
            out = out.filter(F.col(column).isin(values))
    return out


# --- KPIs over facts ---------------------------------------------------------

def _three_means() -> list:
    return [rounded_mean(F.col("actual_score")).alias("avg_actual_score"),
            rounded_mean(F.col("predicted_score")).alias("avg_predicted_score"),
            rounded_mean(F.col("prediction_error")).alias("avg_prediction_error")]


def _error_range() -> list:
    return [F.min("prediction_error").alias("min_prediction_error"),
            F.max("prediction_error").alias("max_prediction_error")]


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Count, three 4-place means and the error range; one row even on empty input."""
    return facts.agg(F.count(F.lit(1)).alias("total_predictions"), *_three_means(), *_error_range())


def average_error(facts: DataFrame) -> DataFrame:
    """The mean stored prediction error rounded once to four places."""
    return facts.agg(rounded_mean(F.col("prediction_error")).alias("average_prediction_error"))


def country_summary(details: DataFrame) -> DataFrame:
    """Per exact country name: count, three means and the error range."""
    return details.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("total_predictions"), *_three_means(), *_error_range())


def year_summary(facts: DataFrame) -> DataFrame:
    """Per source year: count and three means, years ascending."""
    return (facts.groupBy("source_year").agg(F.count(F.lit(1)).alias("total_predictions"), *_three_means())
            .orderBy("source_year"))


def year_error_range(facts: DataFrame) -> DataFrame:
    """Per source year: count, mean error and error range, years ascending."""
    return (facts.groupBy("source_year")
            .agg(F.count(F.lit(1)).alias("total_predictions"),
                 rounded_mean(F.col("prediction_error")).alias("avg_prediction_error"), *_error_range())
            .orderBy("source_year"))


def prediction_trend(facts: DataFrame, grain: str = "minute") -> DataFrame:
    """Per minute of prediction time with facts: count and three means, ascending."""
    bucket = time_bucket(F.col("prediction_timestamp").cast("timestamp_ntz"), grain)
    return (facts.groupBy(bucket.alias(f"prediction_{grain}"))
            .agg(F.count(F.lit(1)).alias("total_predictions"), *_three_means())
            .orderBy(f"prediction_{grain}"))


# --- measures over the detail ------------------------------------------------

def error_band_counts(detail: DataFrame) -> DataFrame:
    """Rows per error band, largest first."""
    return (detail.groupBy("error_band").agg(F.count(F.lit(1)).alias("total_predictions"))
            .orderBy(F.desc("total_predictions"), "error_band"))


def score_extent(detail: DataFrame) -> DataFrame:
    """Lowest and highest of all actual and predicted scores."""
    return detail.agg(
        F.least(F.min("actual_score"), F.min("predicted_score")).alias("min_score"),
        F.greatest(F.max("actual_score"), F.max("predicted_score")).alias("max_score"))


def score_measures(detail: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Total and the three unrounded means of error, actual and predicted score."""
    measures = [F.count(F.lit(1)).alias("total_predictions"),
                exact_mean(F.col("prediction_error")).alias("average_prediction_error"),
                exact_mean(F.col("actual_score")).alias("average_actual_score"),
                exact_mean(F.col("predicted_score")).alias("average_predicted_score")]
    by = list(by)
    return detail.groupBy(*by).agg(*measures) if by else detail.agg(*measures)


def prediction_bias(detail: DataFrame) -> DataFrame:
    """Mean predicted minus mean actual per source year, plus an all-years row (null year)."""
    bias = exact_mean(F.col("predicted_score")) - exact_mean(F.col("actual_score"))
    return (detail.rollup("source_year")
            .agg(F.count(F.lit(1)).alias("predictions"), bias.alias("prediction_bias"))
            .orderBy(F.asc_nulls_last("source_year")))


def band_measures(detail: DataFrame, by: Iterable[str] = ("country_name",),
                  contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Low, medium and high band counts as three columns (0 when a band is empty)."""
    from streamscore.contract import HIGH_BAND, LOW_BAND, MEDIUM_BAND
    band = F.col("error_band")
    measures = [F.count_if(band == LOW_BAND).alias("low_error_predictions"),
                F.count_if(band == MEDIUM_BAND).alias("medium_error_predictions"),
                F.count_if(band == HIGH_BAND).alias("high_error_predictions")]
    by = list(by)
    return detail.groupBy(*by).agg(*measures) if by else detail.agg(*measures)


# --- measures over raw events ------------------------------------------------

def event_quality(raw: DataFrame) -> DataFrame:
    """Raw events per status with their share of all events, largest first."""
    counts = raw.groupBy("processing_status").agg(F.count(F.lit(1)).alias("total_events"))
    return share_of_total(counts, "total_events", "percentage").orderBy(
        F.desc("total_events"), "processing_status")


def share_of_total(counts: DataFrame, count_col: str, out_col: str) -> DataFrame:
    """100 x count / total over an already aggregated (small) frame, two places."""
    total = counts.agg(F.sum(count_col).alias("_total"), F.lit(0).alias("_k"))
    joined = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return joined.withColumn(out_col, percentage(F.col(count_col), F.col("_total"))).drop("_k", "_total")


def validity_measures(raw: DataFrame) -> DataFrame:
    """Valid and invalid events (RECEIVED counts as invalid) and the valid fraction."""
    valid = F.count_if(F.col("processing_status") == VALID)
    invalid = F.count_if(F.col("processing_status").isNull() | (F.col("processing_status") != VALID))
    return (raw.agg(valid.alias("valid_events"), invalid.alias("invalid_events"))
            .withColumn("valid_event_rate",
                        F.try_divide(F.col("valid_events").cast("double"),
                                     (F.col("valid_events") + F.col("invalid_events")).cast("double"))))


def rejected_events(raw: DataFrame) -> DataFrame:
    """Every event whose status is not VALID, newest first."""
    return (raw.filter(F.col("processing_status").isNull() | (F.col("processing_status") != VALID))
            .select("raw_event_id", "processing_status", "error_message",
                    F.col("received_at").cast("timestamp_ntz").alias("received_at"), "event_payload_text")
            .orderBy(F.desc("received_at"), F.desc("raw_event_id")))


def processing_latency(raw: DataFrame) -> DataFrame:
    """Per status: events, events still without a processing time, and seconds from receipt to processing.

    Mean and largest latency are over events that have both times; a backlog of
    RECEIVED events shows as ``unprocessed_events``.
    """
    seconds = F.unix_micros(F.col("processed_at").cast("timestamp")) - \
        F.unix_micros(F.col("received_at").cast("timestamp"))
    return (raw.groupBy("processing_status")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(F.col("processed_at").isNull()).alias("unprocessed_events"),
                 F.round(F.avg(seconds) / F.lit(1_000_000.0), 6).alias("avg_latency_seconds"),
                 (F.max(seconds) / F.lit(1_000_000.0)).alias("max_latency_seconds"))
            .orderBy(F.desc("total_events"), "processing_status"))


def country_year_scores(details: DataFrame) -> DataFrame:
    """Per exact country name and source year: count, 4-place means of actual and predicted, signed bias."""
    bias = exact_mean(F.col("predicted_score")) - exact_mean(F.col("actual_score"))
    return (details.groupBy("country_name", "source_year")
            .agg(F.count(F.lit(1)).alias("total_predictions"),
                 rounded_mean(F.col("actual_score")).alias("avg_actual_score"),
                 rounded_mean(F.col("predicted_score")).alias("avg_predicted_score"),
                 bias.alias("prediction_bias"))
            .orderBy("country_name", "source_year"))


# --- rankings and top-k ------------------------------------------------------

def country_ranking(details: DataFrame, n: int | None = None, columns: Iterable[str] | None = None) -> DataFrame:
    """Countries by count desc, rounded mean error desc, then name."""
    ranked = (details.groupBy("country_name").agg(F.count(F.lit(1)).alias("total_predictions"), *_three_means())
              .orderBy(F.desc("total_predictions"), F.desc("avg_prediction_error"), "country_name"))
    if n is not None:
        ranked = ranked.limit(n)
    return ranked.select(*columns) if columns else ranked


def top_countries(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most predictions, ties by name."""
    return (summary.orderBy(F.desc("total_predictions"), "country_name").limit(n)
            .select("country_name", "total_predictions"))


def predicted_vs_actual(details: DataFrame) -> DataFrame:
    """Every detailed prediction with scores and error, newest first."""
    return (details.select("prediction_id", "country_name", "source_year", *SCORES, "prediction_timestamp")
            .orderBy(F.desc("prediction_timestamp"), F.desc("prediction_id")))


def worst_predictions(details: DataFrame, n: int = 10, columns: Iterable[str] | None = None) -> DataFrame:
    """The ``n`` largest stored errors, ties by prediction id."""
    cols = list(columns or ["prediction_id", "country_name", "source_year", *SCORES, "prediction_timestamp"])
    return details.orderBy(F.desc("prediction_error"), "prediction_id").limit(n).select(*cols)


def latest_predictions(detail: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` newest predictions by id."""
    return (detail.orderBy(F.desc("prediction_id")).limit(n)
            .select("prediction_id", "raw_event_id", "country_name", "source_year", "processing_status",
                    "prediction_error"))


def trace_predictions(tables: WarehouseTables, n: int = 20) -> DataFrame:
    """The ``n`` newest facts by id with their original message text."""
    newest = (tables.facts.join(tables.raw_columns("raw_event_id"), "raw_event_id", "left_semi")
              .orderBy(F.desc("prediction_id")).limit(n))
    texts = tables.raw_log.select("raw_event_id", "event_payload_text").join(
        F.broadcast(newest.select("raw_event_id")), "raw_event_id", "left_semi").distinct()
    return (newest.join(texts, "raw_event_id").orderBy(F.desc("prediction_id"))
            .select("prediction_id", "raw_event_id", "event_payload_text", *SCORES))


# --- load checks -------------------------------------------------------------

def retention_report(tables: WarehouseTables) -> DataFrame:
    """Raw events and their UTF-8 text bytes per day of receipt and status."""
    events = tables.raw_log.select(
        "raw_event_id", F.to_date("received_at").alias("received_day"), "processing_status",
        F.octet_length("event_payload_text").cast("bigint").alias("text_bytes")).distinct()
    return events.groupBy("received_day", "processing_status").agg(
        F.count(F.lit(1)).alias("total_events"), F.sum("text_bytes").alias("text_bytes"))


def landing_gaps(tables: WarehouseTables) -> DataFrame:
    """Runs of source offsets that never reached the landing table, per topic and partition.

    A gap lies between two offsets that follow each other in the table; offsets outside its range are unknown.
    Rows without a full position are left out. Offsets are cut into ranges, so a busy partition is searched by many tasks.
    """
    source = ["kafka_topic", "kafka_partition"]
    landed = (tables.raw_log.select(*source, "kafka_offset").dropna().distinct()
              .withColumn("_range", F.shiftright("kafka_offset", OFFSET_RANGE_BITS)))
    ahead = F.lead("kafka_offset").over(W.partitionBy(*source, "_range").orderBy("kafka_offset"))
    within = landed.select(*source, "kafka_offset", ahead.alias("_next"))
    # Between ranges only the last offset of one and the first of the next matter.
    ends = landed.groupBy(*source, "_range").agg(F.min("kafka_offset").alias("_first"), F.max("kafka_offset").alias("kafka_offset"))
    between = ends.select(*source, "kafka_offset", F.lead("_first").over(
        W.partitionBy(*source).orderBy("_range")).alias("_next"))
    return (within.unionByName(between).where("_next > kafka_offset + 1")
            .select(*source, (F.col("kafka_offset") + 1).alias("first_offset"), (F.col("_next") - 1).alias("last_offset"),
                    (F.col("_next") - F.col("kafka_offset") - 1).alias("lost_messages")))


def valid_without_prediction(tables: WarehouseTables) -> DataFrame:
    """VALID raw events that no fact references; expected to be zero."""
    valid = tables.raw_columns("raw_event_id", where=F.col("processing_status") == VALID)
    orphans = valid.join(tables.facts.select("raw_event_id"), "raw_event_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("valid_events_without_prediction"))


def table_counts(tables: WarehouseTables, names: tuple[str, str, str, str] = (
        "raw_happiness_events", "dim_country", "dim_date", "fact_predictions")) -> DataFrame:
    """Row counts of the four tables; raw events count distinct ids."""
    parts = [
        tables.raw_log.agg(F.count_distinct("raw_event_id").alias("rows")).select(F.lit(names[0]).alias("table_name"), "rows"),
        tables.country.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(names[1]).alias("table_name"), "rows"),
        tables.date.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(names[2]).alias("table_name"), "rows"),
        tables.facts.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(names[3]).alias("table_name"), "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_breaches(df: DataFrame, key: str, name: str) -> DataFrame:
    """Key values held by two or more distinct rows (exact copies are one row)."""
    fp = df.select(F.col(key).alias("_key"), row_fingerprint(df).alias("_fp"))
    per_key = fp.groupBy("_key").agg(F.count_distinct("_fp").alias("_rows"))
    return per_key.agg(F.count_if(F.col("_rows") > 1).alias("breaches")).select(
        F.lit(name).alias("check_name"), "breaches")


def _count_check(df: DataFrame, condition, name: str) -> DataFrame:
    return df.agg(F.count_if(condition).alias("breaches")).select(F.lit(name).alias("check_name"), "breaches")


def audit_integrity(tables: WarehouseTables, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Breaches of keys, foreign keys and value checks the storage does not enforce."""
    facts, country, date = tables.facts, tables.country, tables.date
    raw_rows = tables.raw_log.select("raw_event_id", "processing_status", row_fingerprint(tables.raw_log).alias("_fp")) \
        .dropDuplicates(["raw_event_id", "_fp"])
    checks = [
        _key_breaches(tables.raw_log, "raw_event_id", "raw_id"),
        _key_breaches(facts, "prediction_id", "fact_id"),
        facts.groupBy("raw_event_id").count().agg(F.count_if(F.col("count") > 1).alias("breaches"))
             .select(F.lit("fact_raw_event").alias("check_name"), "breaches"),
        _key_breaches(country, "country_id", "country_id"),
        _key_breaches(country, "country_name", "country_name"),
        _key_breaches(date, "date_id", "date_id"),
        _key_breaches(date, "full_date", "full_date"),
        _orphans(facts, tables.raw_log.select("raw_event_id").distinct(), "raw_event_id", "orphan_raw"),
        _orphans(facts, bounded_broadcast(country.select("country_id").distinct()), "country_id", "orphan_country"),
        _orphans(facts, bounded_broadcast(date.select("date_id").distinct()), "date_id", "orphan_date"),
        _count_check(raw_rows, ~F.coalesce(F.col("processing_status").isin(list(STATUSES)), F.lit(False)),
                     "raw_status"),
        _count_check(facts, ~F.coalesce(F.col("source_year").between(contract.min_year, contract.max_year),
                                        F.lit(False)), "source_year"),
        _count_check(facts, ~F.coalesce(F.col("actual_score").between(0, contract.max_target), F.lit(False)),
                     "actual_score"),
        _count_check(facts, ~F.coalesce(F.col("predicted_score").between(0, contract.max_target), F.lit(False)),
                     "predicted_score"),
        _count_check(facts, ~F.coalesce(F.col("prediction_error") >= 0, F.lit(False)), "prediction_error"),
        _count_check(date, ~F.coalesce(F.col("month").between(1, 12) & F.col("day").between(1, 31)
                                       & F.col("quarter").between(1, 4), F.lit(False)), "date_parts"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _orphans(facts: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    missing = facts.select(key).join(keys, key, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("breaches")).select(F.lit(name).alias("check_name"), "breaches")


def kpi_totals(scored: DataFrame, clock: str = "prediction_timestamp",
               contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Headline totals over the VALID rows of scored events.

    Facts, distinct countries, distinct minutes of the clock column, three
    4-place means, the largest stored error and the three band counts. The
    VALID condition sits inside each aggregate rather than in a filter, which
    keeps the long status expression out of the scan.
    """
    from streamscore.contract import HIGH_BAND, LOW_BAND, MEDIUM_BAND
    valid = F.col("processing_status") == VALID
    band = error_band(F.col("prediction_error"), contract)
    return scored.agg(
        F.count_if(valid).alias("facts"),
        F.count_distinct(F.when(valid, F.col(contract.country))).alias("countries"),
        F.count_distinct(F.when(valid, time_bucket(F.col(clock).cast("timestamp_ntz")))).alias("minutes"),
        rounded_mean(F.when(valid, F.col("actual_score"))).alias("avg_actual_score"),
        rounded_mean(F.when(valid, F.col("predicted_score"))).alias("avg_predicted_score"),
        rounded_mean(F.when(valid, F.col("prediction_error"))).alias("avg_prediction_error"),
        F.max(F.when(valid, F.col("prediction_error"))).alias("max_error"),
        F.count_if(valid & (band == LOW_BAND)).alias("low_errors"),
        F.count_if(valid & (band == MEDIUM_BAND)).alias("medium_errors"),
        F.count_if(valid & (band == HIGH_BAND)).alias("high_errors"))


# --- dashboard ---------------------------------------------------------------

def dashboard_tables(tables: WarehouseTables) -> dict[str, DataFrame]:
    """The six report datasets, each in report order."""
    details = prediction_details(tables)
    detail = predictions_detail(details)
    return {
        "predictions_detail": detail.orderBy("prediction_id"),
        "kpi_summary": kpi_summary(tables.facts),
        "country_summary": country_summary(details).orderBy(F.desc("total_predictions"), "country_name"),
        "year_summary": year_summary(tables.facts),
        "prediction_trend": prediction_trend(tables.facts),
        "event_quality": event_quality(tables.raw),
    }


def register_views(tables: WarehouseTables, contract: Contract = DEFAULT_CONTRACT) -> list[str]:
    """Register the warehouse and its report views as temporary SQL views; returns their names."""
    details = prediction_details(tables)
    detail = predictions_detail(details, contract)
    views = {
        "raw_happiness_events": tables.raw_log, "dim_country": tables.country, "dim_date": tables.date,
        "fact_predictions": tables.facts,
        "dim_raw_event": raw_event_view(tables),
        "vw_prediction_details": details,
        "vw_raw_event_quality": event_quality(tables.raw_columns("raw_event_id", "processing_status")),
        "pbi_predictions_detail": detail,
        "pbi_country_summary": country_summary(details),
        "pbi_year_summary": year_summary(tables.facts),
        "pbi_prediction_trend": prediction_trend(tables.facts),
        "pbi_event_quality": event_quality(tables.raw_columns("raw_event_id", "processing_status")),
        "pbi_kpi_summary": kpi_summary(tables.facts),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
