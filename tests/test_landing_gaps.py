from pyspark.sql import functions as F

from streamscore.operators.reports import landing_gaps
from streamscore.sources.legacy import WarehouseTables


def test_gaps_of_one_partition_are_found_by_several_tasks(spark):
    lost = [*range(3, 30_000, 700), *range(4090, 4100), *range(9000, 21_000)]
    offsets = sorted(set(range(30_000)) - set(lost))
    log = (spark.createDataFrame([(k,) for k in [*offsets, *offsets[:50]]], "kafka_offset long")
           .select(F.lit("scores").alias("kafka_topic"), F.lit(0).alias("kafka_partition"), "kafka_offset"))
    want = [(a + 1, b - 1, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = (landing_gaps(WarehouseTables(log, None, None, None)).where("last_offset < 9000")
                 .withColumn("task", F.spark_partition_id()).collect())
        gaps = landing_gaps(WarehouseTables(log, None, None, None)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.first_offset, r.last_offset, r.lost_messages) for r in gaps) == want
    assert len({r.task for r in found}) > 1
