"""Live report tables from the partial sums that each batch leaves in the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.contract import VALID
from streamscore.functions.expressions import percentage
from streamscore.operators.warehouse import Warehouse


def _live_means(wh: Warehouse, by: str) -> DataFrame:
    """Facts and their three 4-place means per ``by``, from the per-batch partial sums."""
    sums = wh.read("live_partials").where(F.col("processing_status") == VALID).groupBy(by).agg(
        F.sum("events").alias("total_predictions"), *[F.sum(c).alias(c) for c in ("sum_actual", "sum_predicted", "sum_error")])

    def mean(c: str) -> Column:
        return F.round(F.try_divide(F.col(c).cast("decimal(17,3)"),
                                    F.col("total_predictions").cast("decimal(20,0)")), 4).cast("double")

    return sums.select(by, "total_predictions", mean("sum_actual").alias("avg_actual_score"),
                       mean("sum_predicted").alias("avg_predicted_score"), mean("sum_error").alias("avg_prediction_error"))


def live_trend(wh: Warehouse) -> DataFrame:
    """Facts and mean scores per minute of message time."""
    means = _live_means(wh, "window_start").where("window_start is not null")
    return means.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                        *means.columns[1:]).orderBy("window_start")


def live_country_ranking(wh: Warehouse) -> DataFrame:
    """Countries by number of facts, then mean error, then name."""
    return _live_means(wh, "country_name").orderBy(
        F.desc("total_predictions"), F.desc("avg_prediction_error"), "country_name")


def live_event_quality(wh: Warehouse) -> DataFrame:
    """Messages per final status and their share of all."""
    counts = wh.read("live_partials").groupBy("processing_status").agg(F.sum("events").alias("total_events"))
    total = counts.agg(F.sum("total_events").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select("processing_status", "total_events",
                    percentage(F.col("total_events"), F.col("_all")).alias("percentage"))
            .orderBy(F.desc("total_events"), "processing_status"))
