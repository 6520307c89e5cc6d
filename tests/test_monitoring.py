"""Country variants, model backtests, feature drift and whole runs against plain Python over whole tables."""

import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq

import plain_extracts as PX
import plain_validator as PV
from streamscore.functions.names import plain_name
from streamscore.plans import event_jobs, full_run, monitoring_jobs
from test_event_jobs import _checked, _positions, _round


def _mean4(values):
    return float((sum(values, Decimal(0)) / len(values)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def test_plain_names():
    # Made-up spellings: composed and decomposed accents, case pairs of other lengths, white space of many kinds.
    a_ring, e_acute, sharp_s, ideographic = chr(0xC5), chr(0xE9), chr(0xDF), chr(0x3000)
    assert plain_name(f" {a_ring}land{ideographic}\t I{e_acute} ") == plain_name("aland ie") == "aland ie"
    assert plain_name(unicodedata.normalize("NFD", e_acute)) == "e" and plain_name(sharp_s) == plain_name("SS") == "ss"
    assert plain_name("a\x1cb") == "a\x1cb" and plain_name("\x85") == "" and plain_name("St. Lia") != plain_name("St Lia")


def test_country_variants(spark, data_dir):
    base = str(data_dir / "odd")
    totals = defaultdict(int)
    for value in _positions(base).values():
        status, _, stored = _checked(value)
        if status == "VALID":
            totals[stored[0]] += 1
    groups = defaultdict(list)
    for name in totals:
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").casefold()
        groups[re.sub(r"\s+", " ", bare).strip()].append(name)
    want = {(n, min(g, key=lambda n: (-totals[n], len(n), n)), len(g), totals[n]) for g in groups.values() if len(g) > 1 for n in g}
    got = monitoring_jobs.country_name_variants(spark, base).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0


def test_backtest(spark, data_dir):
    base = str(data_dir / "odd")
    want = defaultdict(list)
    for f in pq.read_table(f"{base}/prediction_facts.parquet").to_pylist():
        for m in pq.read_table(f"{base}/score_models.parquet").to_pylist():
            prediction = m["intercept"]
            for name, weight in zip(m["features"], m["coefficients"]):
                prediction += weight * float(f[name])
            want[m["model_id"], m["model_name"], f["source_year"]].append(
                (_round(abs(float(f["actual_score"]) - prediction), 3), f["prediction_error"]))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in monitoring_jobs.backtest_models(spark, base).collect()}
    assert got == {k: (len(v), _mean4([e for e, _ in v]), _mean4([s for _, s in v]), sum(e < s for e, s in v),
                       sum(e > s for e, s in v)) for k, v in want.items()}


def test_feature_drift(spark, data_dir):
    base = str(data_dir / "odd")
    live = [PV.validate(v)[2] for v in _positions(base).values() if _checked(v)[0] == "VALID"]
    first = {}
    for row, order in PX.clean(base):
        first[row] = min(first.get(row, order), order)
    ordered = sorted(first, key=lambda r: first[r])
    training = np.array([row[2:8] for row in ordered[:len(ordered) * 7 // 10]])
    rows = {r.feature: r for r in monitoring_jobs.feature_drift(spark, base).collect()}
    assert list(rows) == PV.FEATURES
    for k, feature in enumerate(PV.FEATURES):
        old, new, r = training[:, k], np.array([float(v[feature]) for v in live]), rows[feature]
        assert (r.train_rows, r.live_rows, r.train_min, r.train_max) == (len(old), len(new), old.min(), old.max())
        assert np.allclose([r.train_mean, r.live_mean, r.train_stddev, r.live_stddev],
                           [old.mean(), new.mean(), old.std(), new.std()])
        assert (r.below_range, r.above_range) == ((new < old.min()).sum(), (new > old.max()).sum())


def test_daily_runs_and_a_corrected_day(spark, data_dir):
    base = str(data_dir / "sf0.001")
    scores = ["processing_status", "error_field", "country_name", "source_year", "actual_score", "predicted_score", "prediction_error"]
    key = ["topic", "partition", "offset"]
    batch = {m: {tuple(r)[:3]: tuple(r)[3:] for r in event_jobs.score_events_batch(spark, base, m).select(*key, *scores).collect()}
             for m in (1, 2)}
    rows = event_jobs.daily_load(spark, base).collect()
    first = min(r.load_date for r in rows)
    assert len({r.raw_event_id for r in rows}) == len(rows) == len(batch[1])
    for r in rows:
        assert r.model_id == (2 if r.load_date == first else 1)
        assert tuple(r[c] for c in scores) == batch[r.model_id][r.topic, r.partition, r.offset]
        assert (r.country_id is None) == (r.processing_status != "VALID")
    names = {(r.country_id, r.country_name) for r in rows if r.country_id is not None}
    assert len(names) == len({i for i, _ in names}) == len({n for _, n in names})


def test_extracts_to_dashboard(spark, data_dir):
    base = str(data_dir / "sf0.01")
    first = {}
    for row, order in PX.clean(base):
        first[row] = min(first.get(row, order), order)
    ordered = sorted(first, key=lambda r: first[r])
    x, y = np.array([row[2:8] for row in ordered]), np.array([row[8] for row in ordered])
    cut, ones = len(ordered) * 7 // 10, np.ones((len(x), 1))
    weights = np.linalg.lstsq(np.hstack((ones, x))[:cut], y[:cut], rcond=None)[0]
    want = defaultdict(list)
    for row, prediction in zip(ordered, np.hstack((ones, x)) @ weights):
        stored = _round(float(prediction), 3)
        if 2015 <= row[1] <= 2019 and min(row[2:]) >= 0 and row[8] <= 10 and 0 <= stored <= 10 and len(row[0]) <= 150:
            want[row[0]].append((float(_round(row[8], 3)), float(stored), abs(row[8] - prediction)))
    rows = full_run.extracts_to_dashboard(spark, base).collect()
    assert {r.country_name: r.total_predictions for r in rows} == {k: len(v) for k, v in want.items()}
    for r in rows:
        assert np.allclose(tuple(r)[2:], np.mean(want[r.country_name], axis=0), atol=1.1e-3)
