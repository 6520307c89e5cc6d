"""Streaming jobs over a message log folder, run until the available input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT
from streamscore.operators.live import live_country_ranking as country_ranking
from streamscore.operators.live import live_event_quality as event_quality, live_trend
from streamscore.operators.scoring import load_weights
from streamscore.operators.warehouse import Warehouse, scored_messages
from streamscore.session import ensure_settings, new_work_dir
from streamscore.sources.tables import MESSAGE_SCHEMA, read_table
from streamscore.streaming import scoring as S

C = DEFAULT_CONTRACT


def message_stream(spark: SparkSession, base: str, name: str = "event_messages.parque[t]",
                   files_per_trigger: int | None = None) -> DataFrame:
    """The message table ``<base>/<name>`` read as a file stream with the envelope schema.

    ``name`` is a pattern, since a stream reads a single file only by pattern; the default matches one table exactly.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("basePath", base)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{name}")


def drain(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scoring_stream(spark: SparkSession, base: str, model_id: int = 1, root: str | None = None,
                   seed: bool = True) -> DataFrame:
    """Run the scoring stream until drained; the warehouse rows per message position."""
    ensure_settings(spark)
    wh = Warehouse(spark, root or new_work_dir(spark, "stream-warehouse")).create()
    if seed:
        wh.seed_dimensions(read_table(spark, base, "country_dim"), read_table(spark, base, "date_dim"))
    weights = load_weights(read_table(spark, base, "score_models"), model_id)
    drain(S.run_scoring_stream(message_stream(spark, base), wh, weights.prediction(), C))
    return scored_messages(wh)


def backfill_drain(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Replay every message into an empty warehouse, stop when drained, report table counts."""
    ensure_settings(spark)
    wh = Warehouse(spark, new_work_dir(spark, "backfill")).create()
    weights = load_weights(read_table(spark, base, "score_models"), model_id)
    drain(S.run_scoring_stream(message_stream(spark, base), wh, weights.prediction(), C))
    return wh.counts()


def _live(spark: SparkSession, base: str, model_id: int, name: str, report) -> DataFrame:
    """The live table ``name`` as the drained scoring stream left it."""
    ensure_settings(spark)
    wh = Warehouse(spark, new_work_dir(spark, "live")).create()
    weights = load_weights(read_table(spark, base, "score_models"), model_id)
    drain(S.run_scoring_stream(message_stream(spark, base), wh, weights.prediction(), C, live={name: report}))
    return spark.read.parquet(S.live_table(wh, name))


def live_prediction_trend(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Per-minute counts and means of VALID scores on message time, renewed with every micro-batch."""
    return _live(spark, base, model_id, "prediction_trend", live_trend).orderBy("window_start")


def live_event_quality(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Status counts and shares of all positions, renewed with every micro-batch."""
    return _live(spark, base, model_id, "event_quality", event_quality).orderBy(
        F.desc("total_events"), "processing_status")


def live_country_ranking(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Countries by scored messages and mean error, renewed with every micro-batch."""
    return _live(spark, base, model_id, "country_ranking", country_ranking).orderBy(
        F.desc("total_predictions"), F.desc("avg_prediction_error"), "country_name")
