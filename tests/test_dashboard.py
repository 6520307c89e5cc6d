"""The dashboard's datasets as files."""

from streamscore.plans import warehouse_reports


def test_dashboard_datasets_hold_the_reports(spark, data_dir):
    base = str(data_dir / "odd")
    rows = {r.dataset: r for r in warehouse_reports.dashboard_tables(spark, base).collect()}
    assert len(rows) == 6
    for name in ("kpi_summary", "year_summary", "event_quality", "predictions_detail"):
        report = getattr(warehouse_reports, name)(spark, base)
        written = spark.read.parquet(rows[name].location)
        assert written.count() == rows[name].rows == report.count()
        assert written.select(*report.columns).exceptAll(report).count() == 0
