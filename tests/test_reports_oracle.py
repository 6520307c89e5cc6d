"""Each report that has a DuckDB statement of its result is compared with it over the same tables."""

from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from streamscore.plans import repair_jobs
from streamscore.plans import warehouse_reports as W

SQL_DIR = Path(W.__file__).parent / "sql"
TABLES = ["raw_event_log", "country_dim", "date_dim", "prediction_facts"]
ORDERED = {"year_error_range", "event_quality", "error_band_counts", "country_ranking", "latest_predictions",
           "worst_predictions", "year_summary", "prediction_trend", "top_countries", "country_ranking_top20",
           "predicted_vs_actual", "worst_predictions_12", "worst_predictions_20", "rejected_events",
           "trace_predictions", "processing_latency", "country_year_scores"}


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    return value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_duckdb_sql(spark, data_dir, folder, name):
    base = str(data_dir / folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = [tuple(_norm(v) for v in r) for r in con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()]
    job = getattr(W, name, None) or getattr(repair_jobs, name)
    got = [tuple(_norm(v) for v in r) for r in job(spark, base).collect()]
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
