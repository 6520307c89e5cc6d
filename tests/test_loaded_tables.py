"""What loading jobs leave in each warehouse table, and what publishing writes, against plain Python over whole tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

import plain_extracts as PX
import plain_validator as PV
from streamscore.plans import event_jobs as E
from streamscore.plans import extract_jobs as X
from streamscore.session import new_work_dir
from test_event_jobs import _checked, _positions, _round


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def checked(base):
    return {k: _checked(v) for k, v in _positions(base).items()}


def _at(r):
    return r.kafka_topic, r.kafka_partition, r.kafka_offset


def test_landing_keeps_every_message(spark, base):
    values = _positions(base)
    rows = {_at(r): r for r in E.land_raw_events(spark, base).collect()}
    assert rows.keys() == values.keys() and len({r.raw_event_id for r in rows.values()}) == len(rows)
    parsed = {(r.topic, r.partition, r.offset): r.parsed for r in E.parse_events(spark, base).collect()}
    for k, value in values.items():
        r = rows[k]
        assert r.processing_status == "RECEIVED" and r.received_at and r.has_payload == parsed[k]
        try:
            assert r.event_payload_text == (value or b"").decode()
        except UnicodeDecodeError:
            assert r.event_payload_text is not None


def test_every_message_has_its_outcome(spark, base, checked):
    rows = {_at(r): r for r in E.record_outcomes(spark, base).collect()}
    assert {k: (r.processing_status, r.error_field) for k, r in rows.items()} == {k: v[:2] for k, v in checked.items()}
    assert all(r.processed_at and (r.error_message is None) == (r.processing_status == "VALID") for r in rows.values())


def test_dimensions_keep_their_rows_and_facts_refer_to_them(spark, base, checked):
    valid = {k: v[2] for k, v in checked.items() if v[0] == "VALID"}
    old = {r["country_name"]: (r["country_id"], r["created_at"]) for r in pq.read_table(f"{base}/country_dim.parquet").to_pylist()}
    countries = E.upsert_countries(spark, base).collect()
    assert sorted(r.country_name for r in countries) == sorted(old.keys() | {v[0] for v in valid.values()})
    assert len({r.country_id for r in countries}) == len(countries)
    assert {r.country_name: (r.country_id, r.created_at) for r in countries if not r.is_new} == old
    known = {r["year"]: r["date_id"] for r in pq.read_table(f"{base}/date_dim.parquet").to_pylist()}
    values = {k: PV.validate(v)[2] for k, v in _positions(base).items() if k in valid}
    years = {k: v["year"] for k, v in values.items()}
    dates = {r.year: r for r in E.upsert_dates(spark, base).collect()}
    assert dates.keys() == known.keys() | set(years.values())
    for year, r in dates.items():
        assert (r.full_date, r.month, r.day, r.quarter, r.month_name) == (date(year, 1, 1), 1, 1, 1, "January")
        assert r.is_new == (year not in known) and (r.is_new or r.date_id == known[year])
    facts = {_at(r): r for r in E.load_facts(spark, base).collect()}
    assert facts.keys() == valid.keys()
    for k, r in facts.items():
        name, *scores = valid[k]
        assert [r.actual_score, r.predicted_score, r.prediction_error] == scores and r.prediction_timestamp
        assert (r.source_year, r.date_id) == (years[k], dates[years[k]].date_id)
        assert name not in old or r.country_id == old[name][0]
        assert [r[f] for f in PV.FEATURES] == [_round(float(values[k][f]), 6) for f in PV.FEATURES]


def test_routing_splits_messages(spark, base, checked):
    aside = new_work_dir(spark, "test-rejected")
    valid = {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in E.route_events(spark, base, aside).collect()}
    judged = {k: PV.validate(v) for k, v in _positions(base).items()}
    assert valid == {k: (v["country"], v["year"], *(float(v[f]) for f in PV.NUMBERS)) for k, (s, _, v) in judged.items() if s == "VALID"}
    rejected = {(r.topic, r.partition, r.offset): (r.processing_status, r.error_field) for r in spark.read.parquet(aside).collect()}
    assert rejected == {k: (s, f) for k, (s, f, _) in judged.items() if s != "VALID"}


def test_published_messages_hold_every_observation(spark, data_dir):
    base, folder = str(data_dir / "odd"), new_work_dir(spark, "test-published")
    rows = sorted(tuple(r) for r in X.publish_observations(spark, base, folder).collect())
    assert rows == sorted(row for row, _ in PX.clean(base))
    messages = spark.read.parquet(folder).collect()
    assert all(m.key is None and PV.validate(bytes(m.value))[0] in ("VALID", "INVALID_VALUES") for m in messages)


def test_available_columns(spark, data_dir):
    base = str(data_dir / "odd")
    want = {k: (v[8], v[2], v[3], v[5], str(v[0])) for k, v in PX.read_extracts(base).items()}
    assert {(r.file_name, r.line_no): tuple(r)[2:] for r in X.select_available_columns(spark, base).collect()} == want


def test_forest_metrics(spark, base):
    r = X.train_forest(spark, base).first()
    assert (r.model_type, r.rows) == ("forest", len({row for row, _ in PX.clean(base)})) and 0 <= r.mae <= r.rmse and r.r2 <= 1
    assert r.features == "gdp,family,health,freedom,generosity,corruption"
