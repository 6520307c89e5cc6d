"""Validation: hand-written edge cases and a brute-force comparison on whole message tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_validator as PV
from streamscore.operators.validate import parse_events, score_and_check, validate_events
from streamscore.operators.scoring import LinearWeights
from streamscore.sources.messages import read_messages
from streamscore.sources.tables import MESSAGE_SCHEMA

BASE = ('{"country": "Aland", "year": 2017, "gdp": 1.2, "family": 1.1, "health": 0.7, "freedom": 0.5, '
        '"generosity": 0.2, "corruption": 0.1, "actual_happiness_score": 5.5}')
MODEL = LinearWeights(1, 2.2, (("gdp", 1.0), ("family", 0.5), ("health", 1.0), ("freedom", 1.0),
                               ("generosity", 0.5), ("corruption", 1.0)))


def _with(**changes):
    text = BASE
    for key, value in changes.items():
        import re
        text = re.sub(rf'"{key}": [^,}}]+', f'"{key}": {value}', text)
    return text


def _drop(*keys):
    import json
    doc = json.loads(BASE)
    for k in keys:
        doc.pop(k)
    return json.dumps(doc)


# Made-up messages for the test, one per rule of the contract.
CASES = [
    (BASE, "VALID", None),
    (BASE[:-1] + ', "extra": [1, 2]}', "VALID", None),
    (_with(country='""'), "VALID", None),
    (_with(gdp="1"), "VALID", None),
    (_with(year="2015"), "VALID", None),
    (_with(gdp="0", actual_happiness_score="10"), "VALID", None),
    (_with(gdp="true"), "VALID", None),
    (BASE[:-1] + ', "gdp": -1}', "INVALID_VALUES", "gdp"),
    ("", "INVALID_SCHEMA", None),
    (BASE[:40], "INVALID_SCHEMA", None),
    (BASE + " x", "INVALID_SCHEMA", None),
    (BASE + " ]", "INVALID_SCHEMA", None),
    (BASE.replace('"', "'"), "INVALID_SCHEMA", None),
    ("{}", "INVALID_SCHEMA", ",".join(PV.FIELDS)),
    ("[1]", "INVALID_SCHEMA", ",".join(PV.FIELDS)),
    ('"x"', "INVALID_SCHEMA", ",".join(PV.FIELDS)),
    ("5", "INVALID_SCHEMA", ",".join(PV.FIELDS)),
    ("null", "INVALID_SCHEMA", ",".join(PV.FIELDS)),
    (_with(gdp="NaN"), "INVALID_SCHEMA", None),
    (_with(gdp="Infinity"), "INVALID_SCHEMA", None),
    (_with(gdp="1e999"), "INVALID_SCHEMA", None),
    (_drop("gdp", "health"), "INVALID_SCHEMA", "gdp,health"),
    (_with(gdp="null"), "INVALID_SCHEMA", "gdp"),
    (_with(gdp='"1.2"'), "INVALID_SCHEMA", "gdp"),
    (_with(gdp="[1]"), "INVALID_SCHEMA", "gdp"),
    (_with(year="2019.0"), "INVALID_SCHEMA", "year"),
    (_with(year='"2019"'), "INVALID_SCHEMA", "year"),
    (_drop("gdp").replace('"Aland"', "7"), "INVALID_SCHEMA", "gdp"),
    (_with(year="2014"), "INVALID_VALUES", "year"),
    (_with(year="2020"), "INVALID_VALUES", "year"),
    (_with(year="true"), "INVALID_VALUES", "year"),
    (_with(year="12345678901234567890"), "INVALID_VALUES", "year"),
    (_with(year="2020", gdp="-1"), "INVALID_VALUES", "year"),
    (_with(family="-1", freedom="-1"), "INVALID_VALUES", "family"),
    (_with(actual_happiness_score="10.001"), "INVALID_VALUES", "actual_happiness_score"),
]


def _frame(spark, values):
    rows = [("t", 0, i, None, None, v if v is None or isinstance(v, bytes) else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_edge_cases(spark):
    got = validate_events(_frame(spark, [c[0] for c in CASES])).orderBy("offset") \
        .select("processing_status", "error_field").collect()
    for (text, status, field), row in zip(CASES, got):
        assert (row.processing_status, row.error_field) == (status, field), text
        assert PV.validate(text.encode())[:2] == (status, field), text


def test_bytes_that_are_not_text(spark):
    # Made-up byte strings: invalid UTF-8 and a null message.
    got = validate_events(_frame(spark, [b"\xc3\x28", None])).orderBy("offset").collect()
    assert [(r.processing_status, r.error_field, r.parsed) for r in got] == [
        ("INVALID_SCHEMA", None, False), ("INVALID_SCHEMA", None, False)]


def test_repeated_key_takes_last_value(spark):
    text = BASE[:-1] + ', "gdp": 2.5}'
    row = validate_events(_frame(spark, [text])).first()
    assert row.processing_status == "VALID" and row.gdp == 2.5


def test_storability(spark):
    long_name = "x" * 151
    values = [_with(gdp="10000"), _with(country=f'"{long_name}"'), _with(gdp="9.9"),
              _with(gdp="0", family="0", health="0", freedom="0", generosity="0", corruption="0")]
    weights = LinearWeights(1, -0.0004, MODEL.terms)
    checked = score_and_check(validate_events(_frame(spark, values)), MODEL.prediction()) \
        .orderBy("offset").collect()
    assert [(r.processing_status, r.error_field) for r in checked[:3]] == [
        ("PREDICTION_ERROR", "gdp"), ("PREDICTION_ERROR", "country"), ("PREDICTION_ERROR", "predicted_score")]
    low = score_and_check(validate_events(_frame(spark, values[3:])), weights.prediction()).first()
    assert low.processing_status == "VALID" and str(low.predicted_score) == "0.000"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_brute_force_whole_table(spark, data_dir, folder):
    base = str(data_dir / folder)
    got = {(r.topic, r.partition, r.offset): r for r in
           validate_events(read_messages(spark, base)).select(
               "topic", "partition", "offset", "processing_status", "error_field", "parsed", "json_kind",
               "country", "year", "gdp", "actual_happiness_score").collect()}
    table = pq.read_table(f"{base}/event_messages.parquet").to_pylist()
    for m in table:
        status, field, values = PV.validate(m["value"])
        ok, doc = PV.parse(m["value"])
        r = got[(m["topic"], m["partition"], m["offset"])]
        assert (r.processing_status, r.error_field, r.parsed) == (status, field, ok), m["value"]
        if ok:
            assert r.json_kind == PV.kind(doc)
        if values:
            assert (r.country, r.year, r.gdp, r.actual_happiness_score) == (
                values["country"], values["year"], values["gdp"], values["actual_happiness_score"])


def test_parse_kinds(spark):
    texts = ['{"a": 1}', "[1]", '"s"', "1.5", "true", "null", "{'a': 1}"]
    got = parse_events(_frame(spark, texts)).orderBy("offset").select("parsed", "json_kind").collect()
    assert [(r.parsed, r.json_kind) for r in got] == [
        (True, "object"), (True, "array"), (True, "string"), (True, "number"), (True, "boolean"),
        (True, "null"), (False, None)]
