"""Linear scoring with named weights (score_models rows) as plain column arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT
from streamscore.operators.joins import bounded_broadcast
from streamscore.operators.validate import linear_prediction


@dataclass(frozen=True)
class LinearWeights:
    """Intercept and (feature, coefficient) terms in the order they are added."""

    model_id: int
    intercept: float
    terms: tuple[tuple[str, float], ...]

    def prediction(self) -> Column:
        return linear_prediction(self.intercept, list(self.terms))


def _weights(row) -> LinearWeights:
    features, coefs = list(row["features"]), list(row["coefficients"])
    if len(features) != len(coefs):
        raise ValueError(f"model {row['model_id']}: {len(features)} features but {len(coefs)} coefficients")
    return LinearWeights(int(row["model_id"]), float(row["intercept"]), tuple(zip(features, map(float, coefs))))


def load_weights(models: DataFrame, model_id: int = 1) -> LinearWeights:
    """The parameters of one model (a single small row)."""
    rows = models.filter(F.col("model_id") == model_id).select(
        "model_id", "features", "coefficients", "intercept").take(2)
    if len(rows) != 1:
        raise ValueError(f"expected exactly one model with id {model_id}, found {len(rows)}")
    return _weights(rows[0])


def score_linear(observations: DataFrame, models: DataFrame) -> DataFrame:
    """One row per observation and model with ``model_id`` and ``prediction``.

    Each model's terms are added left to right in its own order, features matched by name. The job fails on a model that
    names an unknown feature or has features without coefficients.
    """
    numbers = [name for name, kind in observations.dtypes if kind == "double"]
    usable = (F.size("features") == F.size("coefficients")) & F.forall("features", lambda f: f.isin(numbers))
    refused = F.raise_error(F.concat(F.lit("unusable features or coefficients in model "), F.col("model_id")))
    weights = models.select(F.col("model_id").cast("bigint").alias("model_id"),
                            F.col("intercept").cast("double").alias("_intercept"),
                            F.when(usable, F.arrays_zip("features", "coefficients")).otherwise(refused).alias("_terms"))
    values = F.create_map(*[part for name in numbers for part in (F.lit(name), F.col(name))])
    # Every pair of observation and model is a row of the result.
    return (observations.withColumn("_values", values).crossJoin(bounded_broadcast(weights))
            .withColumn("prediction", F.aggregate("_terms", F.col("_intercept"), lambda total, term: total
                                                  + term["coefficients"] * F.element_at("_values", term["features"])))
            .drop("_values", "_intercept", "_terms"))


def regression_metrics(scored: DataFrame, label: str = DEFAULT_CONTRACT.target, prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """rows, MAE, RMSE and R^2 = 1 - SSres/SStot (null when the label has no variance)."""
    e = F.col(label) - F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            (F.lit(1.0) - F.try_divide(F.sum(e * e), F.var_pop(label) * F.count(F.lit(1)))).alias("r2")]
    out = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return out.withColumn("r2", F.when(F.isnan("r2"), None).otherwise(F.col("r2")))
