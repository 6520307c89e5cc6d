"""Message jobs against a plain-Python statement of the same rules over whole tables."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import plain_validator as PV
from streamscore.plans import event_jobs as E
from streamscore.sources.tables import MESSAGE_SCHEMA

MODEL_TERMS = [("gdp", 1.0), ("family", 0.5), ("health", 1.0), ("freedom", 1.0), ("generosity", 0.5),
               ("corruption", 1.0)]


def _round(x: float, places: int):
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _checked(value):
    status, field, values = PV.validate(value)
    if status != "VALID":
        return status, field, None
    if len(values["country"]) > 150:
        return "PREDICTION_ERROR", "country", None
    for f in PV.FEATURES:
        if abs(_round(values[f], 6)) >= 10000:
            return "PREDICTION_ERROR", f, None
    pred = 2.2
    for name, coef in MODEL_TERMS:
        pred = pred + coef * values[name]
    stored = _round(pred, 3)
    if not (0 <= stored <= 10):
        return "PREDICTION_ERROR", "predicted_score", None
    actual = values["actual_happiness_score"]
    return "VALID", None, (values["country"], _round(actual, 3), stored, _round(abs(actual - pred), 3))


def _positions(base):
    out = {}
    for m in pq.read_table(f"{base}/event_messages.parquet").to_pylist():
        out[(m["topic"], m["partition"], m["offset"])] = m["value"]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_storable_and_flagship(spark, data_dir, folder):
    base = str(data_dir / folder)
    expected = {k: _checked(v) for k, v in _positions(base).items()}
    got = {(r.topic, r.partition, r.offset): (r.processing_status, r.error_field)
           for r in E.check_storable(spark, base).collect()}
    assert got == {k: v[:2] for k, v in expected.items()}
    groups = defaultdict(list)
    for status, _, stored in expected.values():
        if status == "VALID":
            groups[stored[0]].append(stored[1:])

    def mean(values):
        return float((sum(values, Decimal(0)) / len(values)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))

    want = {c: (len(v), mean([a for a, _, _ in v]), mean([p for _, p, _ in v]), mean([e for _, _, e in v]))
            for c, v in groups.items()}
    rows = E.country_error_ranking_from_events(spark, base).collect()
    assert {r.country_name: (r.total_predictions, r.avg_actual_score, r.avg_predicted_score,
                             r.avg_prediction_error) for r in rows} == want
    order = [(-r.total_predictions, -r.avg_prediction_error, r.country_name) for r in rows]
    assert order == sorted(order)


def test_step_outputs(spark, data_dir):
    base = str(data_dir / "odd")
    messages = _positions(base)
    parsed = {k: PV.parse(v) for k, v in messages.items()}
    got = {(r.topic, r.partition, r.offset): (r.parsed, r.json_kind) for r in E.parse_events(spark, base).collect()}
    assert got == {k: (ok, PV.kind(doc) if ok else None) for k, (ok, doc) in parsed.items()}
    missing = {(r.topic, r.partition, r.offset): list(r.missing) for r in E.missing_event_fields(spark, base).collect()}
    assert missing == {k: [f for f in PV.FIELDS if not (isinstance(doc, dict) and f in doc)]
                       for k, (ok, doc) in parsed.items() if ok}
    typed = {(r.topic, r.partition, r.offset): r.bad_field for r in E.event_type_errors(spark, base).collect()}
    want_typed = {}
    for k, (ok, doc) in parsed.items():
        if ok and isinstance(doc, dict) and all(f in doc for f in PV.FIELDS):
            status, field, _ = PV.validate(messages[k])
            want_typed[k] = field if status == "INVALID_SCHEMA" else None
    assert typed == want_typed
    values = {(r.topic, r.partition, r.offset): r.bad_field for r in E.event_value_errors(spark, base).collect()}
    want_values = {}
    for k, v in messages.items():
        status, field, _ = PV.validate(v)
        if status in ("VALID", "INVALID_VALUES"):
            want_values[k] = field
    assert values == want_values
    summary = {(r.processing_status, r.error_field): r.messages for r in E.rejection_summary(spark, base).collect()}
    counts = defaultdict(int)
    for v in messages.values():
        counts[_checked(v)[:2]] += 1
    assert summary == dict(counts)


@pytest.mark.parametrize("job", [E.parse_events, E.event_type_errors, E.event_value_errors, E.validate_events])
def test_each_message_is_parsed_once(spark, tmp_path, job):
    """In brackets, and in braces only if it holds a bracket itself."""
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/event_messages.parquet")
    plan = job(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2
