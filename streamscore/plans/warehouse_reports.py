"""Report jobs over a score warehouse stored as Parquet tables below one folder.

The folder holds ``raw_event_log``, ``country_dim``, ``date_dim`` and
``prediction_facts``. Each function returns the report as a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.contract import HIGH_BAND
from streamscore.operators import reports as R
from streamscore.session import ensure_settings, new_work_dir
from streamscore.sources.legacy import read_legacy


def _tables(spark: SparkSession, base: str):
    ensure_settings(spark)
    return read_legacy(spark, base)


def _detail(spark: SparkSession, base: str) -> DataFrame:
    return R.predictions_detail(R.prediction_details(_tables(spark, base)))


def raw_event_view(spark: SparkSession, base: str) -> DataFrame:
    return R.raw_event_view(_tables(spark, base))


def prediction_details(spark: SparkSession, base: str) -> DataFrame:
    return R.prediction_details(_tables(spark, base), payload=True)


def predictions_detail(spark: SparkSession, base: str) -> DataFrame:
    return _detail(spark, base)


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.kpi_summary(_tables(spark, base).facts)


def average_error(spark: SparkSession, base: str) -> DataFrame:
    return R.average_error(_tables(spark, base).facts)


def country_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.country_summary(R.prediction_details(_tables(spark, base)))


def year_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.year_summary(_tables(spark, base).facts)


def year_error_range(spark: SparkSession, base: str) -> DataFrame:
    return R.year_error_range(_tables(spark, base).facts)


def prediction_trend(spark: SparkSession, base: str) -> DataFrame:
    return R.prediction_trend(_tables(spark, base).facts)


def event_quality(spark: SparkSession, base: str) -> DataFrame:
    return R.event_quality(_tables(spark, base).raw_columns("raw_event_id", "processing_status"))


def error_band_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.error_band_counts(_detail(spark, base))


def score_extent(spark: SparkSession, base: str) -> DataFrame:
    return R.score_extent(_detail(spark, base))


def validity_measures(spark: SparkSession, base: str) -> DataFrame:
    return R.validity_measures(_tables(spark, base).raw_columns("raw_event_id", "processing_status"))


def score_measures(spark: SparkSession, base: str) -> DataFrame:
    return R.score_measures(_detail(spark, base))


def prediction_bias(spark: SparkSession, base: str) -> DataFrame:
    return R.prediction_bias(_detail(spark, base))


def band_measures(spark: SparkSession, base: str) -> DataFrame:
    return R.band_measures(_detail(spark, base))


def slice_predictions(spark: SparkSession, base: str, years=(2016, 2018), countries=(),
                      bands=(HIGH_BAND,), statuses=("VALID",)) -> DataFrame:
    """Detail rows for the report's slicers (defaults: 2016 and 2018, high errors, VALID)."""
    sliced = R.slice_predictions(_detail(spark, base), years, countries, bands, statuses)
    return sliced.select("prediction_id", "country_name", "source_year", "error_band", "processing_status",
                         "prediction_error")


def country_ranking(spark: SparkSession, base: str) -> DataFrame:
    return R.country_ranking(R.prediction_details(_tables(spark, base)))


def country_ranking_top20(spark: SparkSession, base: str) -> DataFrame:
    return R.country_ranking(R.prediction_details(_tables(spark, base)), n=20,
                             columns=["country_name", "total_predictions", "avg_prediction_error"])


def top_countries(spark: SparkSession, base: str) -> DataFrame:
    return R.top_countries(R.country_summary(R.prediction_details(_tables(spark, base))), 10)


def predicted_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    return R.predicted_vs_actual(R.prediction_details(_tables(spark, base)))


def worst_predictions(spark: SparkSession, base: str) -> DataFrame:
    return R.worst_predictions(R.prediction_details(_tables(spark, base)), 10)


def worst_predictions_12(spark: SparkSession, base: str) -> DataFrame:
    return R.worst_predictions(_detail(spark, base), 12, [
        "prediction_id", "country_name", "source_year", "actual_score", "predicted_score", "prediction_error"])


def worst_predictions_20(spark: SparkSession, base: str) -> DataFrame:
    return R.worst_predictions(_detail(spark, base), 20, [
        "prediction_id", "raw_event_id", "country_name", "source_year", "actual_score", "predicted_score",
        "prediction_error"])


def latest_predictions(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_predictions(_detail(spark, base), 15)


def rejected_events(spark: SparkSession, base: str) -> DataFrame:
    not_valid = F.col("processing_status").isNull() | (F.col("processing_status") != "VALID")
    return R.rejected_events(_tables(spark, base).raw_columns(
        "raw_event_id", "processing_status", "error_message", "received_at", "event_payload_text", where=not_valid))


def valid_without_prediction(spark: SparkSession, base: str) -> DataFrame:
    return R.valid_without_prediction(_tables(spark, base))


def trace_predictions(spark: SparkSession, base: str) -> DataFrame:
    return R.trace_predictions(_tables(spark, base), 20)


def audit_integrity(spark: SparkSession, base: str) -> DataFrame:
    return R.audit_integrity(_tables(spark, base))


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.table_counts(_tables(spark, base))


def write_dashboard(tables: WarehouseTables, out: str) -> DataFrame:
    """Write the six report datasets as Parquet, each in report order; returns where each lies and its rows."""
    spark, written = tables.facts.sparkSession, []
    for name, rows in R.dashboard_tables(tables).items():
        path = f"{out}/{name}"
        rows.write.mode("overwrite").parquet(path)
        written.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("dataset"), F.lit(path).alias("location"), "rows"))
    return reduce(DataFrame.unionByName, written)


def dashboard_tables(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The six report datasets of the legacy warehouse, written as Parquet."""
    return write_dashboard(_tables(spark, base), output or new_work_dir(spark, "dashboard"))


def processing_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per status: events, backlog without a processing time, and receipt-to-processing seconds."""
    return R.processing_latency(_tables(spark, base).raw_columns(
        "raw_event_id", "processing_status", "received_at", "processed_at"))


def country_year_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per country and survey year of detailed facts: count, 4-place means and signed bias."""
    return R.country_year_scores(R.prediction_details(_tables(spark, base)))


def retention_report(spark: SparkSession, base: str) -> DataFrame:
    return R.retention_report(_tables(spark, base))


def landing_gaps(spark: SparkSession, base: str) -> DataFrame:
    return R.landing_gaps(_tables(spark, base))
