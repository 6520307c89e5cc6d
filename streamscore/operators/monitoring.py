"""Watching what the warehouse reports and models rest on: split countries, other models, drifting features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, Contract
from streamscore.functions.expressions import rounded_mean, to_storage_scale
from streamscore.functions.names import plain_names
from streamscore.operators.indexing import reliable_checkpoint
from streamscore.operators.scoring import score_linear


def name_variants(ranking: DataFrame) -> DataFrame:
    """Names that differ only in case, accents or white space, with the most used one of each group.

    ``ranking`` has one row per exact ``country_name`` with its ``total_predictions``.
    """
    # Written first, so that each name is taken apart once.
    named = reliable_checkpoint(ranking.select("country_name", "total_predictions", plain_names("country_name").alias("plain")),
                                "plain-names")
    best = F.min(F.struct(-F.col("total_predictions"), F.length("country_name"), F.col("country_name").alias("name")))
    groups = (named.groupBy("plain").agg(F.count(F.lit(1)).alias("variants"), best.alias("best")).where("variants > 1")
              .select("plain", "variants", F.col("best.name").alias("suggested_name")))
    return named.join(groups, "plain").select("country_name", "suggested_name", "variants", "total_predictions")


def backtest(facts: DataFrame, models: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Errors of every model on the stored facts beside those of the predictions once served, per model and year.

    Facts are scored by all models and summed up in the same task, so only one row per model and year is shuffled.
    """
    known = facts.select("source_year", "prediction_error", F.col("actual_score").cast("double").alias("_actual"),
                         *[F.col(f).cast("double").alias(f) for f in contract.features])
    error = to_storage_scale(F.abs(F.col("_actual") - F.col("prediction")), 17, contract.score_precision[1])
    scored = score_linear(known, models).withColumn("_error", error)
    return (scored.groupBy("model_id", "source_year").agg(
        F.count(F.lit(1)).alias("facts"), rounded_mean(F.col("_error")).alias("avg_model_error"),
        rounded_mean(F.col("prediction_error")).alias("avg_served_error"),
        F.count_if(F.col("_error") < F.col("prediction_error")).alias("improved"),
        F.count_if(F.col("_error") > F.col("prediction_error")).alias("worsened"))
        .join(models.select(F.col("model_id").cast("bigint").alias("model_id"), "model_name"), "model_id")
        .select("model_id", "model_name", "source_year", "facts", "avg_model_error", "avg_served_error", "improved", "worsened"))


def feature_drift(training: DataFrame, live: DataFrame, used: Column, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Each feature's distribution in training beside that of the live rows for which ``used`` holds: a row per feature.

    Live values outside the range seen in training are counted. Each side is read once for all features.
    """
    def extent(side: str, wanted: Column) -> list[Column]:
        return [F.count_if(wanted).alias(f"{side}_rows"), *[
            call(F.when(wanted, F.col(f))).alias(f"{side}_{name}_{f}") for f in contract.features
            for name, call in (("mean", F.avg), ("stddev", F.stddev_pop))]]

    trained = training.agg(*extent("train", F.lit(True)), *[
        call(f).alias(f"{name}_{f}") for f in contract.features for name, call in (("min", F.min), ("max", F.max))])
    # One row, so it can go to every task.
    ranged = live.crossJoin(F.broadcast(trained.select(*[f"{end}_{f}" for f in contract.features for end in ("min", "max")])))
    seen = ranged.agg(*extent("live", used), *[
        F.count_if(used & outside).alias(f"{name}_{f}") for f in contract.features for name, outside in (
            ("below", F.col(f) < F.col(f"min_{f}")), ("above", F.col(f) > F.col(f"max_{f}")))])
    both = reliable_checkpoint(trained.crossJoin(F.broadcast(seen)), "feature-drift")
    return reduce(DataFrame.unionByName, [both.select(
        F.lit(f).alias("feature"), "train_rows", "live_rows", F.col(f"train_mean_{f}").alias("train_mean"),
        F.col(f"live_mean_{f}").alias("live_mean"), F.col(f"train_stddev_{f}").alias("train_stddev"),
        F.col(f"live_stddev_{f}").alias("live_stddev"), F.col(f"min_{f}").alias("train_min"), F.col(f"max_{f}").alias("train_max"),
        F.col(f"below_{f}").alias("below_range"), F.col(f"above_{f}").alias("above_range")) for f in contract.features])
