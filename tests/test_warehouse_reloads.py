"""Loading a warehouse more than once: nothing is lost, ids stay, retries replace, failures leave messages landed."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from streamscore.operators.loading import process_batch
from streamscore.operators.warehouse import Warehouse, scored_messages
from streamscore.session import new_work_dir
from streamscore.sources.tables import MESSAGE_SCHEMA

SCORE = "gdp + 1"


def _messages(spark, countries, start=0, topic="scores"):
    """Made-up valid events, one for each country."""
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(topic, 0, start + k, at, None, bytearray(json.dumps({
        "country": name, "year": 2017, "gdp": 1.0, "family": 1.0, "health": 0.5, "freedom": 0.5, "generosity": 0.1,
        "corruption": 0.1, "actual_happiness_score": 5.0}).encode())) for k, name in enumerate(countries)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_work_dir(spark, "test-reloads")).create()


def test_batches_add_up_and_a_rerun_changes_no_id(spark, warehouse):
    first, second = _messages(spark, ["Peru", "Chad"]), _messages(spark, ["Chad", "Oman"], start=10)
    process_batch(warehouse, first, "a", F.expr(SCORE))
    process_batch(warehouse, second, "b", F.expr(SCORE))
    before = sorted(scored_messages(warehouse).collect())
    ids = sorted(warehouse.read("dim_country").select("country_id", "country_name").collect())
    process_batch(warehouse, first, "a", F.expr(SCORE))
    assert sorted(scored_messages(warehouse).collect()) == before and len(before) == 4
    assert sorted(warehouse.read("dim_country").select("country_id", "country_name").collect()) == ids and len(ids) == 3
    assert {r.country_name for r in before} == {"Peru", "Chad", "Oman"}


def test_a_retry_with_another_model_leaves_no_stale_fact(spark, warehouse):
    messages = _messages(spark, ["Peru"])
    process_batch(warehouse, messages, "a", F.expr(SCORE))
    assert warehouse.read("fact_predictions").count() == 1
    process_batch(warehouse, messages, "a", F.col("gdp") * 1e9)
    assert scored_messages(warehouse).first().processing_status == "PREDICTION_ERROR"
    assert warehouse.read("fact_predictions").count() == 0 and warehouse.read("live_partials").where("processing_status = 'VALID'").count() == 0


def test_messages_are_landed_when_scoring_fails_and_a_retry_completes_them(spark, warehouse):
    messages = _messages(spark, ["Peru"])
    with pytest.raises(Exception, match="no such model"):
        process_batch(warehouse, messages, "a", F.raise_error(F.lit("no such model")).cast("double"))
    assert warehouse.raw_log().first().processing_status == "RECEIVED"
    process_batch(warehouse, messages, "a", F.expr(SCORE))
    row = warehouse.raw_log().select("processing_status", F.unix_timestamp("received_at").alias("at")).first()
    assert row.processing_status == "VALID"
    assert abs(row["at"] - datetime.now(timezone.utc).timestamp()) < 600


def test_many_topics_fit(spark, warehouse):
    messages = _messages(spark, ["Peru"] * 200).withColumn("topic", F.concat(F.lit("t"), F.col("offset")))
    process_batch(warehouse, messages, "a", F.expr(SCORE), land_only=True)
    assert warehouse.read("raw_landing").select("raw_event_id").distinct().count() == 200
