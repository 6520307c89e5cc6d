"""Extract jobs against a plain-Python CSV reading of the same lines."""

from collections import Counter

import numpy as np
import pytest

import plain_extracts as PX
from streamscore.plans import extract_jobs as X


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_and_harmonize(spark, data_dir, folder):
    base = str(data_dir / folder)
    want = PX.read_extracts(base)
    got = {(r.file_name, r.line_no): (r.year, r.country, r.gdp, r.family, r.health, r.freedom, r.generosity,
                                      r.corruption, r.actual_happiness_score)
           for r in X.read_extracts(spark, base).collect()}
    assert got == {k: v[:-1] for k, v in want.items()}
    clean = PX.clean(base)
    harmonized = sorted(tuple(r) for r in X.harmonize_extracts(spark, base).collect())
    assert harmonized == sorted({row for row, _ in clean})
    copies = Counter(row for row, _ in clean)
    dups = {tuple(r)[:-1]: r.copies for r in X.duplicate_observations(spark, base).collect()}
    assert dups == {k: v for k, v in copies.items() if v > 1}
    loaded = sorted(tuple(r) for r in X.load_observations(spark, base).collect())
    assert loaded == sorted(row for row, _ in clean)


def test_split_and_models(spark, data_dir):
    base = str(data_dir / "sf0.01")
    first = {}
    for row, order in PX.clean(base):
        first[row] = min(first.get(row, order), order)
    ordered = sorted(first, key=lambda r: first[r])
    cut = len(ordered) * 7 // 10
    split = {tuple(r)[:9]: (r.row_index, r.split) for r in X.ordered_split(spark, base).collect()}
    assert split == {row: (i, "train" if i < cut else "test") for i, row in enumerate(ordered)}
    x = np.array([row[2:8] for row in ordered[:cut]])
    y = np.array([row[8] for row in ordered[:cut]])
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)
    terms = {r.term: r.coefficient for r in X.train_linear(spark, base).collect()}
    got = [terms[t] for t in ["intercept", "gdp", "family", "health", "freedom", "generosity", "corruption"]]
    assert np.allclose(got, coef, atol=1e-8)
    metrics = X.train_and_report(spark, base).first()
    xt = np.array([row[2:8] for row in ordered[cut:]])
    yt = np.array([row[8] for row in ordered[cut:]])
    pred = np.column_stack([np.ones(len(xt)), xt]) @ coef
    e = yt - pred
    assert metrics.rows == len(ordered)
    assert np.isclose(metrics.mae, np.mean(np.abs(e))) and np.isclose(metrics.rmse, np.sqrt(np.mean(e * e)))
    assert np.isclose(metrics.r2, 1 - np.sum(e * e) / np.sum((yt - yt.mean()) ** 2))


def test_profiles(spark, data_dir):
    base = str(data_dir / "odd")
    nulls = Counter()
    rows = Counter()
    for name, _, _, header, fields in PX.records(base):
        rows[name] += 1
        cells = fields[:len(header)] + [""] * max(0, len(header) - len(fields))
        nulls[name] += sum(c in PX.MISSING for c in cells)
    got = {r.file_name: (r.rows, r.null_cells) for r in X.profile_nulls(spark, base).collect()}
    assert {k: v for k, v in got.items() if v[0]} == {k: (rows[k], nulls[k]) for k in rows}


def test_feature_target_profile(spark, data_dir):
    from decimal import Decimal
    import math
    base = str(data_dir / "sf0.01")
    rows = {row for row, _ in PX.clean(base)}
    bins = Counter((math.floor(Decimal(repr(r[2])) * 10), math.floor(Decimal(repr(r[8])) * 2)) for r in rows)
    got = X.feature_target_profile(spark, base).collect()
    assert {(r.gdp_bin, r.score_bin): r.observations for r in got} == dict(bins)
    g = np.array([r[2] for r in rows])
    s = np.array([r[8] for r in rows])
    assert np.isclose(got[0].pearson_r, np.corrcoef(g, s)[0, 1])


def test_curated_table_rules(spark, data_dir):
    from streamscore.session import new_work_dir
    base = str(data_dir / "sf0.001")
    folder = new_work_dir(spark, "test-curated")
    # A made-up curated table with one unparseable and one incomplete row.
    rows = [("A", 2015, "1.0", "1", "1", "1", "1", "1", "5"), ("B", 2016, "x", "1", "1", "1", "1", "1", "5"),
            ("C", 2017, "1.0", None, "1", "1", "1", "1", "5")]
    cols = ["country", "year", "gdp", "family", "health", "freedom", "generosity", "corruption",
            "actual_happiness_score"]
    spark.createDataFrame(rows, cols).write.parquet(f"{folder}/good")
    spark.createDataFrame(rows, cols).drop("gdp", "health").write.parquet(f"{folder}/bad")
    got = X.load_observations(spark, base, [f"{folder}/absent", f"{folder}/good"]).collect()
    assert [r.country for r in got] == ["A"]
    with pytest.raises(ValueError, match="gdp, health"):
        X.load_observations(spark, base, f"{folder}/bad")
    assert X.load_observations(spark, base, f"{folder}/absent").count() == len(PX.clean(base))
