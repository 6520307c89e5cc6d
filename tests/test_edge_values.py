"""Values at the edge of what tables and messages may hold."""

from pyspark.sql import functions as F

from streamscore.functions.expressions import decimal_text_to_double
from streamscore.operators import harmonize, reports
from streamscore.operators.joins import row_fingerprint
from streamscore.operators.validate import parse_events
from streamscore.sources.legacy import read_legacy


def test_long_number_with_short_exponent_is_not_json(spark):
    values = spark.createDataFrame([("9" * 251 + "e99",), ("9" * 150 + "e99",)], "value string")
    assert [r.parsed for r in parse_events(values.select(F.col("value").cast("binary"))).collect()] == [False, True]


def test_number_beyond_range_is_missing(spark):
    cells = spark.createDataFrame([("1e999",), ("-1e999",), ("2.5",)], "cell string")
    assert [r[0] for r in cells.select(decimal_text_to_double(F.col("cell"))).collect()] == [None, None, 2.5]


def test_rows_that_differ_in_which_column_is_null_are_distinct(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, None, "x")], "id int, a string, b string")
    assert rows.select(row_fingerprint(rows)).distinct().count() == 2


def test_union_takes_the_first_of_a_repeated_header(spark):
    # Made-up extract with two unnamed trailing columns and a repeated name.
    lines = spark.createDataFrame([("extracts/2018/a.csv", 1, "Country or region,Score,Note,Note,,"),
                                   ("extracts/2018/a.csv", 2, "Peru,5.5,one,two,,")],
                                  "file_name string, line_no int, line string")
    row = harmonize.union_wide(lines).first()
    assert (row.country, row.score, row.Note) == ("Peru", 5.5, "one")


def test_reports_leave_the_payload_unread(spark, data_dir):
    details = reports.prediction_details(read_legacy(spark, str(data_dir / "sf0.001")))
    for report in (reports.country_ranking(details), reports.worst_predictions(details)):
        assert "event_payload" not in report._jdf.queryExecution().executedPlan().toString()
