"""Events left half done are finished once, and a warehouse keeps only facts that hold its checks."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamscore.operators.live import live_country_ranking
from streamscore.operators.loading import process_batch
from streamscore.operators.repair import finish_received
from streamscore.operators.warehouse import Warehouse, scored_messages
from streamscore.plans import repair_jobs
from streamscore.session import new_work_dir
from test_event_jobs import _checked
from test_warehouse_reloads import SCORE, _messages


def test_stuck_events_are_finished_like_new_ones(spark, data_dir):
    base, root = str(data_dir / "odd"), new_work_dir(spark, "test-recovery")
    log = {r["raw_event_id"]: r for r in pq.read_table(f"{base}/raw_event_log.parquet").to_pylist()}
    scored = set(pq.read_table(f"{base}/prediction_facts.parquet")["raw_event_id"].to_pylist())
    want = {}
    for k, r in log.items():
        if r["processing_status"] == "RECEIVED":
            status, field, stored = ("VALID", None, None) if k in scored else _checked(r["event_payload_text"].encode())
            want[k] = (k in scored, status, field, *(stored[2:] if stored else (None, None)))
    from streamscore.sources.legacy import read_legacy
    wh = Warehouse(spark, root).create().import_tables(read_legacy(spark, base))
    facts = wh.read("fact_predictions").count()
    got = {r.raw_event_id: tuple(r)[1:] for r in repair_jobs.recover_stuck_events(spark, base, root=root).collect()}
    assert got == want and any(v[0] for v in want.values())
    new = sum(v[3] is not None for v in want.values())
    assert new and wh.read("fact_predictions").count() == facts + new
    assert wh.read("fact_predictions").groupBy("prediction_id").count().where("count > 1").count() == 0
    after = {r.raw_event_id: r.processing_status for r in wh.raw_log().collect()}
    assert after == {k: want[k][1] if k in want else r["processing_status"] for k, r in log.items()}
    assert repair_jobs.recover_stuck_events(spark, base, root=root).count() == 0


def test_a_batch_retried_after_its_repair_counts_once(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-repair-retry")).create()
    process_batch(wh, _messages(spark, ["Peru"]), "a", F.expr(SCORE))
    process_batch(wh, _messages(spark, ["Chad", "Peru"], start=5), "b", F.expr(SCORE), land_only=True)
    finished = finish_received(wh, F.expr(SCORE)).collect()
    assert [(r.already_scored, r.processing_status) for r in finished] == [(False, "VALID")] * 2
    repaired = sorted(map(tuple, scored_messages(wh).collect()))
    ranking = live_country_ranking(wh).collect()
    assert [(r.country_name, r.total_predictions) for r in ranking] == [("Peru", 2), ("Chad", 1)]
    process_batch(wh, _messages(spark, ["Chad", "Peru"], start=5), "b", F.expr(SCORE))
    assert sorted(map(tuple, scored_messages(wh).collect())) == repaired and len(repaired) == 3
    assert live_country_ranking(wh).collect() == ranking and wh.read("fact_predictions").count() == 3


def test_accepted_facts_load_unchanged(spark, data_dir):
    base, root, aside = str(data_dir / "odd"), new_work_dir(spark, "test-accepted"), new_work_dir(spark, "test-quarantine")
    rows = repair_jobs.quarantine_facts(spark, base, root, aside).collect()
    legacy = spark.read.parquet(f"{base}/prediction_facts.parquet").withColumn(
        "prediction_timestamp", F.col("prediction_timestamp").cast("timestamp"))
    accepted = Warehouse(spark, root).read("fact_predictions").select(*legacy.columns)
    assert accepted.exceptAll(legacy).count() == 0 and accepted.count() == sum(r.accepted for r in rows)
    quarantined = spark.read.parquet(aside)
    assert quarantined.count() + accepted.count() == legacy.count() == len(rows)
    assert {(r.prediction_id, r.breaches) for r in quarantined.collect()} == {
        (r.prediction_id, r.breaches) for r in rows if not r.accepted}
