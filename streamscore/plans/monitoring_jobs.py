"""Jobs that tell when reports or models need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, VALID
from streamscore.operators import monitoring
from streamscore.plans.event_jobs import checked_messages, country_error_ranking_from_events
from streamscore.plans.extract_jobs import ordered_split
from streamscore.session import ensure_settings
from streamscore.sources.messages import POSITION
from streamscore.sources.tables import read_table

C = DEFAULT_CONTRACT


def country_name_variants(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Country names of scored messages that differ only in case, accents or spacing, with a name to merge them under."""
    return monitoring.name_variants(country_error_ranking_from_events(spark, base, model_id))


def backtest_models(spark: SparkSession, base: str) -> DataFrame:
    """Every available model on the stored facts, beside the predictions once served."""
    ensure_settings(spark)
    return monitoring.backtest(read_table(spark, base, "prediction_facts"), read_table(spark, base, "score_models"), C)


def feature_drift(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Features of the messages that are scored now beside those of the rows a model is trained on."""
    live = checked_messages(spark, base, model_id).select(*POSITION, "processing_status", *C.features).distinct()
    training = ordered_split(spark, base).where("split = 'train'")
    return monitoring.feature_drift(training, live, F.col("processing_status") == VALID, C)
