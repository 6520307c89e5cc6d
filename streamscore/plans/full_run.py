"""The whole chain as one job: from survey extracts to dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamscore.contract import DEFAULT_CONTRACT
from streamscore.operators.mirror import TableStore, mirror_to_store
from streamscore.operators.reports import country_summary, prediction_details
from streamscore.operators.warehouse import Warehouse
from streamscore.plans import extract_jobs
from streamscore.plans.warehouse_reports import write_dashboard
from streamscore.session import ensure_settings, new_work_dir
from streamscore.sources.publish import as_delivered, publish

C = DEFAULT_CONTRACT


def extracts_to_dashboard(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Train, publish, score, load and report, starting from an empty warehouse; returns the scores per country.

    Below ``output`` lie the curated observations as CSV, the model and its metrics, the published messages, the warehouse,
    its mirror and the dashboard datasets. Running the job again there starts over with an emptied warehouse.
    """
    ensure_settings(spark)
    out = output or new_work_dir(spark, "full-run")
    wh = Warehouse(spark, f"{out}/warehouse").reset()
    extract_jobs.train_and_report(spark, base, f"{out}/training")
    curated = extract_jobs.load_observations(spark, base, f"{out}/training/cleaned", "csv")
    publish(curated, f"{out}/messages", "wellbeing.observations")
    messages = as_delivered(spark.read.parquet(f"{out}/messages"))
    tables = extract_jobs.load_scored(wh, messages, f"{out}/training/model").tables()
    write_dashboard(tables, f"{out}/dashboard")
    mirror_to_store(tables, TableStore(spark, f"{out}/mirror"))
    return country_summary(prediction_details(tables)).select(
        "country_name", "total_predictions", "avg_actual_score", "avg_predicted_score", "avg_prediction_error")
