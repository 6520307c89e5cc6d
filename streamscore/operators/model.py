"""Model operators: ordered split, MLlib least squares and random forest, scoring, metrics.

Training and evaluation are distributed MLlib jobs; only fitted weights and
metric rows reach the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, Contract
from streamscore.operators.indexing import dense_index
from streamscore.operators.scoring import LinearWeights, regression_metrics

FEATURES_COL = "features_vector"


def first_occurrence(clean: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Distinct observations, each with the (year, file_name, line_no) of its first copy."""
    order = F.min(F.struct("year", "file_name", "line_no")).alias("_first")
    return clean.groupBy(*contract.fields).agg(order).select(
        *contract.fields, F.col("_first.file_name").alias("_file"), F.col("_first.line_no").alias("_line"))


def ordered_split(clean_with_order: DataFrame, fraction: float = 0.7,
                  contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Number distinct observations in file order and mark the first floor(fraction n) as train.

    No shuffling of rows into random sets: the order is year, file name, line.
    Numbering is distributed (range partitions plus partition offsets).
    """
    firsts = first_occurrence(clean_with_order, contract)
    indexed = dense_index(firsts, [contract.year, "_file", "_line"], "row_index")
    n = indexed.count()
    cut = int(n * Decimal(str(fraction)))  # Exactly the fraction as written; in doubles, 0.7 * 90 is below 63.
    return indexed.select(*contract.fields, "row_index",
                          F.when(F.col("row_index") < cut, "train").otherwise("test").alias("split")) \
        .withColumn("_rows", F.lit(n).cast("bigint"))


def assembler(contract: Contract = DEFAULT_CONTRACT, handle_invalid: str = "error") -> VectorAssembler:
    """The six features, unscaled, in contract order."""
    return VectorAssembler(inputCols=list(contract.features), outputCol=FEATURES_COL,
                           handleInvalid=handle_invalid)


def train_linear(train: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> PipelineModel:
    """Ordinary least squares with intercept, no regularization, via the normal equations."""
    lr = LinearRegression(featuresCol=FEATURES_COL, labelCol=contract.target, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          standardization=False)
    return Pipeline(stages=[assembler(contract), lr]).fit(train)


def train_forest(train: DataFrame, contract: Contract = DEFAULT_CONTRACT, trees: int = 120, seed: int = 42,
                 max_depth: int = 12, max_bins: int = 64) -> PipelineModel:
    """Random-forest regression with every feature considered at each split."""
    rf = RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=contract.target, predictionCol="prediction",
                               numTrees=trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
                               featureSubsetStrategy="all")
    return Pipeline(stages=[assembler(contract, "keep"), rf]).fit(train)


def linear_weights(model: PipelineModel, contract: Contract = DEFAULT_CONTRACT, model_id: int = 0) -> LinearWeights:
    """The fitted intercept and coefficients, in feature order."""
    lr = model.stages[-1]
    coefs = [float(c) for c in lr.coefficients]
    return LinearWeights(model_id, float(lr.intercept), tuple(zip(contract.features, coefs)))


def coefficient_table(spark, weights: LinearWeights) -> DataFrame:
    """One row per term: the intercept, then each feature."""
    from streamscore.operators.indexing import literal_frame
    rows = [("intercept", weights.intercept)] + [(name, coef) for name, coef in weights.terms]
    return literal_frame(spark, rows, "term string, coefficient double")


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's prediction (no clipping) and drop the assembled vector."""
    return model.transform(df).drop(FEATURES_COL)


def metrics_row(scored: DataFrame, model_type: str, rows: int, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """model_type, mae, rmse, r2, rows (all cleaned rows) and the comma-joined features."""
    m = regression_metrics(scored, contract.target, "prediction")
    return m.select(F.lit(model_type).alias("model_type"), "mae", "rmse", "r2",
                    F.lit(rows).cast("bigint").alias("rows"),
                    F.lit(",".join(contract.features)).alias("features"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
