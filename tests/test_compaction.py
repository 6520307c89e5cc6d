"""Compaction merges files without changing a row, while loads go on and batches are retried."""

from pyspark.sql import functions as F

from streamscore.operators import compaction
from streamscore.operators.live import live_country_ranking
from streamscore.operators.loading import process_batch
from streamscore.operators.warehouse import SCHEMAS, Warehouse, scored_messages
from streamscore.session import new_work_dir
from test_warehouse_reloads import SCORE, _messages


def _rows(wh):
    return {name: sorted(map(repr, wh.read(name).collect())) for name in SCHEMAS}


def test_compaction_keeps_rows_and_retries_replace_them(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-compaction")).create()
    batches = {key: _messages(spark, names, start=10 * k) for k, (key, names) in enumerate(
        {"a": ["Peru", "Chad"], "b": ["Chad", "Oman"], "c": ["Fiji"]}.items())}
    for key in "ab":
        process_batch(wh, batches[key], key, F.expr(SCORE))
    before, files = _rows(wh), {name: compaction.data_files(wh, name) for name in SCHEMAS}
    compaction.compact(wh)
    assert _rows(wh) == before and _rows(Warehouse(spark, wh.root)) == before
    assert all(1 <= compaction.data_files(wh, name) <= files[name] for name in SCHEMAS)
    assert compaction.data_files(wh, "raw_landing") == 1 < files["raw_landing"]
    compaction.compact(wh)
    assert _rows(wh) == before
    # A retried batch and one that was loaded before add nothing, a new one adds its rows.
    process_batch(wh, batches["a"], "a", F.expr(SCORE))
    process_batch(wh, batches["b"], "again", F.expr(SCORE))
    ids = {r.raw_event_id: r.country_name for r in scored_messages(wh).collect()}
    assert len(ids) == 4 and wh.read("fact_predictions").count() == 4
    assert _rows(wh)["dim_country"] == before["dim_country"]
    process_batch(wh, batches["c"], "c", F.expr(SCORE))
    compaction.compact(wh)
    # After a merge a batch can still be replaced, here with a model whose scores can't be stored.
    process_batch(wh, batches["b"], "b", F.col("gdp") * 1e9)
    assert {r.country_name: r.total_predictions for r in live_country_ranking(wh).collect()} == {"Peru": 1, "Chad": 1, "Fiji": 1}
    assert wh.raw_log().count() == 5 and wh.read("fact_predictions").count() == 3


def test_a_batch_that_runs_during_the_switch_is_not_lost(spark, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "test-switch")).create()
    process_batch(wh, _messages(spark, ["Peru"]), "a", F.expr(SCORE))
    other, switched = Warehouse(spark, wh.root), []

    def interrupted(validated):
        if not switched:  # Another process compacts while the batch is between landing and facts.
            switched.append(compaction.compact(other))
        return validated

    process_batch(wh, _messages(spark, ["Chad"], start=5), "b", F.expr(SCORE), prepare=interrupted)
    fresh = Warehouse(spark, wh.root)
    assert sorted((r.country_name, r.processing_status) for r in scored_messages(fresh).collect()) == [
        ("Chad", "VALID"), ("Peru", "VALID")]
    assert fresh.read("dim_country").count() == 2


def test_no_task_sorts_more_rows_than_allowed(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-file-rows")).create()
    for start, names in enumerate((["Peru", "Chad"], ["Oman", "Fiji"])):
        process_batch(wh, _messages(spark, names, start=10 * start), names[0], F.expr(SCORE))
    before = _rows(wh)
    compaction.compact(wh, file_rows=2)
    assert _rows(wh) == before
    assert compaction.data_files(wh, "raw_landing") == 2
