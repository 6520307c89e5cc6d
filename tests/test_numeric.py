"""Rounding to storage scale, error bands and exact means."""

from decimal import Decimal

from pyspark.sql import functions as F

from streamscore.functions.expressions import error_band, rounded_mean, to_storage_scale
from streamscore.operators.reports import kpi_summary


def test_storage_rounding(spark):
    df = spark.createDataFrame([(0.2504,), (0.2505,), (-0.0004,), (1e6,)], "x double")
    got = [r[0] for r in df.select(to_storage_scale(F.col("x"), 6, 3)).collect()]
    assert got == [Decimal("0.250"), Decimal("0.251"), Decimal("0.000"), None]


def test_error_bands(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("0.250", "0.251", "0.750", "0.751")], "e decimal(6,3)")
    assert [r[0] for r in df.select(error_band(F.col("e"))).collect()] == [
        "Low error", "Medium error", "Medium error", "High error"]


def test_mean_rounds_once(spark):
    rows = [(Decimal("0.100"),)] + [(Decimal("0.000"),)] * 2000
    df = spark.createDataFrame(rows, "e decimal(6,3)")
    assert df.agg(rounded_mean(F.col("e"))).first()[0] == 0.0


def test_empty_summary_has_one_row(spark):
    empty = spark.createDataFrame([], "actual_score decimal(6,3), predicted_score decimal(6,3), "
                                      "prediction_error decimal(6,3)")
    row = kpi_summary(empty).collect()
    assert len(row) == 1 and row[0].total_predictions == 0 and row[0].avg_actual_score is None
