"""Warehouse loads: idempotent batches, invariants, and a stream that equals the batch load."""

from pyspark.sql import functions as F

from streamscore.operators.loading import process_batch
from streamscore.operators.scoring import load_weights
from streamscore.operators.warehouse import Warehouse, scored_messages
from streamscore.plans import stream_jobs
from streamscore.session import new_work_dir
from streamscore.sources.messages import read_messages
from streamscore.sources.tables import read_table


def _load(spark, base, key="batch-0", wh=None):
    wh = wh or Warehouse(spark, new_work_dir(spark, "test-wh")).create()
    weights = load_weights(read_table(spark, base, "score_models"), 1)
    process_batch(wh, read_messages(spark, base), key, weights.prediction())
    return wh


def test_load_invariants_and_retries(spark, data_dir):
    base = str(data_dir / "odd")
    wh = _load(spark, base)
    positions = read_messages(spark, base).select("topic", "partition", "offset").distinct().count()
    first = scored_messages(wh).collect()
    assert len(first) == positions
    facts = wh.read("fact_predictions")
    assert facts.count() == sum(r.processing_status == "VALID" for r in first)
    assert facts.groupBy("raw_event_id").count().filter("count > 1").count() == 0
    assert facts.join(wh.read("dim_country"), "country_id", "left_anti").count() == 0
    assert wh.read("dim_country").groupBy("country_name").count().filter("count > 1").count() == 0
    # The same batch again, and a new batch over the same input, add nothing.
    _load(spark, base, "batch-0", wh)
    _load(spark, base, "batch-1", wh)
    again = scored_messages(wh).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    assert wh.read("raw_landing").count() == positions


def test_stream_equals_batch(spark, data_dir):
    base = str(data_dir / "sf0.001")
    batch = _load(spark, base)
    stream = stream_jobs.scoring_stream(spark, base, seed=False)
    cols = ["topic", "partition", "offset", "processing_status", "error_field", "source_year",
            "actual_score", "predicted_score", "prediction_error", "gdp"]
    assert sorted(map(tuple, stream.select(*cols).collect())) == \
        sorted(map(tuple, scored_messages(batch).select(*cols).collect()))


def test_reset_empties_tables(spark, data_dir):
    wh = _load(spark, str(data_dir / "sf0.001"))
    wh.reset()
    assert [r.rows for r in wh.counts().collect()] == [0, 0, 0, 0]
    assert Warehouse(spark, wh.root).generation == wh.generation


def test_import_then_reset(spark, data_dir):
    from streamscore.plans import admin_jobs
    from streamscore.sources.legacy import read_legacy
    base = str(data_dir / "sf0.001")
    root = new_work_dir(spark, "test-import")
    wh = Warehouse(spark, root).create().import_tables(read_legacy(spark, base))
    tables = read_legacy(spark, base)
    assert wh.read("fact_predictions").count() == tables.facts.count()
    statuses = {r.raw_event_id: r.processing_status for r in wh.raw_log().collect()}
    assert statuses == {r.raw_event_id: r.processing_status for r in tables.raw.collect()}
    counts = admin_jobs.reset_warehouse(spark, base).collect()
    assert [(r.table_name, r.rows) for r in counts] == [("raw_events", 0), ("countries", 0), ("dates", 0),
                                                        ("facts", 0)]


def test_a_batch_from_one_split_is_validated_by_many_tasks(spark):
    # Made-up messages that lie together, as those of one day do in a log.
    log = spark.range(0, 8000, 1, 1).selectExpr(
        "'made.up' topic", "0 partition", "id offset", "timestamp '2026-05-04 10:00:00' timestamp", "cast(null as binary) key",
        "cast('no json' as binary) value")
    wh = Warehouse(spark, new_work_dir(spark, "test-spread")).create()
    process_batch(wh, log.unionByName(log.where("offset < 10")).coalesce(1), "a", F.lit(1.0))
    landed = wh.read("raw_landing")
    assert len(landed.inputFiles()) > 1
    assert sorted(r.kafka_offset for r in landed.collect()) == list(range(8000))
