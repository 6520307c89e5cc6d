"""Live stream tables and store jobs checked against batch computations."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from test_event_jobs import _checked
from streamscore.operators.mirror import STORE_TABLES
from streamscore.plans import admin_jobs, stream_jobs


def _messages(base):
    out = {}
    for m in pq.read_table(f"{base}/event_messages.parquet").to_pylist():
        out[(m["topic"], m["partition"], m["offset"])] = m
    return out


def _mean4(values):
    return float((sum(values, Decimal(0)) / len(values)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def test_live_trend_and_quality(spark, data_dir):
    base = str(data_dir / "sf0.001")
    minutes = defaultdict(list)
    statuses = defaultdict(int)
    for m in _messages(base).values():
        status, _, stored = _checked(m["value"])
        statuses[status] += 1
        if status == "VALID":
            minutes[int(m["timestamp"].timestamp()) // 60 * 60].append(stored[1:])
    trend = stream_jobs.live_prediction_trend(spark, base).withColumn("at", F.unix_timestamp("window_start"))
    got = {r.at: (r.total_predictions, r.avg_actual_score, r.avg_predicted_score, r.avg_prediction_error) for r in trend.collect()}
    want = {k: (len(v), _mean4([a for a, _, _ in v]), _mean4([p for _, p, _ in v]), _mean4([e for _, _, e in v]))
            for k, v in minutes.items()}
    assert got == want
    quality = {r.processing_status: r.total_events for r in stream_jobs.live_event_quality(spark, base).collect()}
    assert quality == dict(statuses)


def test_backfill_counts(spark, data_dir):
    base = str(data_dir / "sf0.001")
    valid = [_checked(m["value"]) for m in _messages(base).values()]
    counts = {r.table_name: r.rows for r in stream_jobs.backfill_drain(spark, base).collect()}
    names = {s[2][0] for s in valid if s[0] == "VALID"}
    assert counts["raw_events"] == len(valid)
    assert counts["facts"] == sum(s[0] == "VALID" for s in valid)
    assert counts["countries"] == len(names)


def test_mirror_round_trip(spark, data_dir):
    from streamscore.operators.mirror import TableStore
    from streamscore.session import new_work_dir
    from streamscore.sources.legacy import read_legacy
    base = str(data_dir / "odd")
    target = new_work_dir(spark, "test-mirror")
    admin_jobs.mirror_warehouse(spark, base, target)
    row = admin_jobs.mirror_warehouse(spark, base, target).first()  # A refresh, so a second copy adds nothing.
    tables = read_legacy(spark, base)
    assert row.raw_events == tables.raw_log.select("raw_event_id").distinct().count()
    assert row.facts == tables.facts.count()
    store = TableStore(spark, target)
    for name, source in zip(STORE_TABLES, [tables.raw, tables.country, tables.date, tables.facts]):
        copy = store.read(name)
        assert copy.exceptAll(source.select(*copy.columns)).count() == 0
        assert source.select(*copy.columns).exceptAll(copy).count() == 0


def test_live_ranking_counts_positions_once_over_micro_batches(spark, data_dir):
    from streamscore.operators.scoring import load_weights
    from streamscore.operators.live import live_country_ranking
    from streamscore.operators.warehouse import Warehouse
    from streamscore.plans.event_jobs import country_error_ranking_from_events
    from streamscore.session import new_work_dir
    from streamscore.sources.messages import read_messages
    from streamscore.sources.tables import read_table
    from streamscore.streaming.scoring import live_table, run_scoring_stream
    base = str(data_dir / "sf0.001")
    source = new_work_dir(spark, "test-source")
    wh = Warehouse(spark, new_work_dir(spark, "test-live")).create()
    weights = load_weights(read_table(spark, base, "score_models"))
    messages = read_messages(spark, base)
    for part, rows in enumerate((messages.where("offset % 3 > 0"), messages.where("offset % 3 < 2"))):  # a third twice
        rows.write.parquet(f"{source}/messages{part}")
        stream_jobs.drain(run_scoring_stream(stream_jobs.message_stream(spark, source, "messages*"), wh,
                                             weights.prediction(), live={"ranking": live_country_ranking}))
    want = country_error_ranking_from_events(spark, base).collect()
    assert live_country_ranking(wh).collect() == want
    assert sorted(spark.read.parquet(live_table(wh, "ranking")).collect()) == sorted(want)
