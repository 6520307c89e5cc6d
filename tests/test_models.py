"""Models: least squares against NumPy, the forest across save and load, linear scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamscore.operators import model as M
from streamscore.operators.scoring import regression_metrics, score_linear
from streamscore.session import new_work_dir

FEATURES = ["gdp", "family", "health", "freedom", "generosity", "corruption"]


def _observations(spark, n=200, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1.5, size=(n, 6))
    y = 2.0 + x @ np.array([1.0, 0.5, 0.8, 1.2, 0.3, 0.9]) + rng.normal(0, 0.1, n)
    rows = [("C", 2015, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    schema = "country string, year int, " + ", ".join(f"{f} double" for f in FEATURES) + \
             ", actual_happiness_score double"
    return spark.createDataFrame(rows, schema), x, y


def test_linear_matches_numpy(spark):
    df, x, y = _observations(spark)
    model = M.train_linear(df)
    w = M.linear_weights(model)
    design = np.column_stack([np.ones(len(x)), x])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = np.array([w.intercept] + [c for _, c in w.terms])
    assert np.allclose(got, expected, atol=1e-9)


def test_forest_save_load(spark):
    df, _, _ = _observations(spark)
    model = M.train_forest(df, trees=10)
    path = f"{new_work_dir(spark, 'test-models')}/forest"
    M.save_model(model, path)
    again = M.load_model(path)
    a = [r.prediction for r in M.score(df, model).orderBy("gdp").collect()]
    b = [r.prediction for r in M.score(df, again).orderBy("gdp").collect()]
    assert a == b
    m = regression_metrics(M.score(df, again)).first()
    assert 0 <= m.mae <= m.rmse and m.r2 <= 1


MODELS = "model_id long, features array<string>, coefficients array<double>, intercept double"


def test_named_weights_in_any_order(spark):
    df, x, _ = _observations(spark, n=20)
    weights = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    models = spark.createDataFrame([(1, FEATURES, weights, 1.0), (2, FEATURES[::-1], weights[::-1], 1.0)], MODELS)
    want = sorted(1.0 + x @ np.array(weights))
    for model in (1, 2):
        got = [r.prediction for r in score_linear(df, models).where(F.col("model_id") == model).collect()]
        assert np.allclose(sorted(got), want)


def test_any_number_of_models(spark):
    df, _, _ = _observations(spark, n=3)
    models = spark.range(1001).select(F.col("id").alias("model_id"), F.array(F.lit("gdp")).alias("features"),
                                      F.array(F.lit(0.0)).alias("coefficients"), F.col("id").cast("double").alias("intercept"))
    scored = score_linear(df, models)
    assert scored.count() == 3003 and scored.where("prediction != model_id").count() == 0


def test_a_model_with_an_unknown_feature_fails(spark):
    df, _, _ = _observations(spark, n=3)
    with pytest.raises(Exception, match="model 7"):
        score_linear(df, spark.createDataFrame([(7, ["rainfall"], [1.0], 0.0)], MODELS)).collect()


def test_scoring_takes_the_saved_model(spark, data_dir):
    from streamscore.plans import extract_jobs
    base = str(data_dir / "sf0.001")
    path = extract_jobs.train_model(spark, base)
    weights = M.linear_weights(M.load_model(path))
    facts = extract_jobs.score_with_saved_model(spark, base, path).where("processing_status = 'VALID'").collect()
    assert facts and all(abs(abs(r.actual_score - r.predicted_score) - r.prediction_error) <= 0.001 for r in facts)
    assert weights.intercept < max(r.predicted_score for r in facts)
    with pytest.raises(Exception):
        extract_jobs.score_with_saved_model(spark, base, path + "-missing")


def test_cleaned_csv_can_be_published(spark, data_dir):
    from streamscore.plans import extract_jobs
    base, out = str(data_dir / "sf0.001"), new_work_dir(spark, "test-training")
    extract_jobs.train_and_report(spark, base, out)
    curated = extract_jobs.load_observations(spark, base, f"{out}/cleaned", "csv")
    clean = extract_jobs.harmonize_extracts(spark, base).select(*curated.columns)
    assert curated.exceptAll(clean).count() == 0 and clean.exceptAll(curated).count() == 0
