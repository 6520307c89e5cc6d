"""Integrity audit against the same checks computed with pandas."""

import pandas as pd

from streamscore.plans import warehouse_reports as W

STATUSES = {"RECEIVED", "VALID", "INVALID_SCHEMA", "INVALID_VALUES", "PREDICTION_ERROR"}


def _key_breaches(df: pd.DataFrame, key: str) -> int:
    distinct = df.astype(str).drop_duplicates()
    return int((distinct.groupby(key).size() > 1).sum())


def test_audit_matches_pandas(spark, data_dir):
    base = data_dir / "odd"
    raw = pd.read_parquet(base / "raw_event_log.parquet")
    facts = pd.read_parquet(base / "prediction_facts.parquet")
    country = pd.read_parquet(base / "country_dim.parquet")
    date = pd.read_parquet(base / "date_dim.parquet")
    raw_rows = raw.astype(str).drop_duplicates()
    want = {
        "raw_id": _key_breaches(raw, "raw_event_id"),
        "fact_id": _key_breaches(facts, "prediction_id"),
        "fact_raw_event": int((facts.groupby("raw_event_id").size() > 1).sum()),
        "country_id": _key_breaches(country, "country_id"),
        "country_name": _key_breaches(country, "country_name"),
        "date_id": _key_breaches(date, "date_id"),
        "full_date": _key_breaches(date, "full_date"),
        "orphan_raw": int((~facts.raw_event_id.isin(raw.raw_event_id)).sum()),
        "orphan_country": int((~facts.country_id.isin(country.country_id)).sum()),
        "orphan_date": int((~facts.date_id.isin(date.date_id)).sum()),
        "raw_status": int((~raw_rows.processing_status.isin(STATUSES)).sum()),
        "source_year": int((~facts.source_year.between(2015, 2019)).sum()),
        "actual_score": int((~facts.actual_score.astype(float).between(0, 10)).sum()),
        "predicted_score": int((~facts.predicted_score.astype(float).between(0, 10)).sum()),
        "prediction_error": int((facts.prediction_error.astype(float) < 0).sum()),
        "date_parts": int((~(date.month.between(1, 12) & date.day.between(1, 31) & date.quarter.between(1, 4))).sum()),
    }
    got = {r.check_name: r.breaches for r in W.audit_integrity(spark, str(base)).collect()}
    assert got == want
