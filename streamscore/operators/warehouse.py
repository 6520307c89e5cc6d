"""The score warehouse this library loads: Parquet tables written per batch.

Tables (each a Parquet folder below the warehouse root):

- ``raw_landing``: every message verbatim with its position and id, written
  before validation;
- ``raw_outcomes``: the final status, failing field, reason and time per message;
- ``dim_country`` / ``dim_date``: dimension rows, created from accepted facts only;
- ``fact_predictions``: one scored row per VALID message, partitioned by source year;
- ``live_partials``: per batch, counts and exact score sums of its new messages per
  status, country and minute of message time; summed over batches they give the live
  tables with no streaming state, late messages included;
- ``topic_codes``: a small registry numbering the topic partitions seen, used in ids.

Every table is partitioned by ``batch_key``. Landing, facts and outcomes are
written with dynamic partition overwrite, so a retried batch replaces exactly
what its earlier attempt wrote. Dimensions and topic codes only ever gain rows, so
ids never change. Tables are written in the order landing,
dimensions, facts, outcomes, so a VALID outcome always has its fact. The raw
event log users see is landing left-joined to outcomes; a message landed
without an outcome shows as RECEIVED.

``raw_event_id`` packs a code and the low bits of the offset into one bigint. The registry has a code for every
stretch of 2^40 offsets of a topic's partition, so the id is deterministic, unique per position and survives retries;
``prediction_id`` equals it. New country and date ids continue after the highest existing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamscore.contract import DEFAULT_CONTRACT, RECEIVED
from streamscore.operators.indexing import literal_frame
from streamscore.operators.joins import bounded_broadcast
from streamscore.operators.layers import current_layers, exists, file_system, publish_layers
from streamscore.sources.legacy import WarehouseTables

BATCH = "batch_key"
DEC_F = T.DecimalType(10, 6)
DEC_S = T.DecimalType(6, 3)

SCHEMAS = {
    "raw_landing": T.StructType([
        T.StructField("raw_event_id", T.LongType()), T.StructField("kafka_topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
        T.StructField("message_timestamp", T.TimestampType()),
        T.StructField("event_payload_text", T.StringType()), T.StructField("event_payload", T.StringType()),
        T.StructField("received_at", T.TimestampType()), T.StructField(BATCH, T.StringType())]),
    "raw_outcomes": T.StructType([
        T.StructField("raw_event_id", T.LongType()), T.StructField("processing_status", T.StringType()),
        T.StructField("error_field", T.StringType()), T.StructField("error_message", T.StringType()),
        T.StructField("processed_at", T.TimestampType()), T.StructField(BATCH, T.StringType())]),
    "dim_country": T.StructType([
        T.StructField("country_id", T.LongType()), T.StructField("country_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()), T.StructField(BATCH, T.StringType())]),
    "dim_date": T.StructType([
        T.StructField("date_id", T.LongType()), T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
        T.StructField("month_name", T.StringType()), T.StructField("created_at", T.TimestampType()),
        T.StructField(BATCH, T.StringType())]),
    "fact_predictions": T.StructType([
        T.StructField("prediction_id", T.LongType()), T.StructField("raw_event_id", T.LongType()),
        T.StructField("country_id", T.LongType()), T.StructField("date_id", T.LongType()),
        *[T.StructField(f, DEC_F) for f in DEFAULT_CONTRACT.features],
        T.StructField("actual_score", DEC_S), T.StructField("predicted_score", DEC_S),
        T.StructField("prediction_error", DEC_S), T.StructField("prediction_timestamp", T.TimestampType()),
        T.StructField("source_year", T.IntegerType()), T.StructField(BATCH, T.StringType())]),
    "live_partials": T.StructType([
        T.StructField("processing_status", T.StringType()), T.StructField("country_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()), T.StructField("events", T.LongType()),
        T.StructField("sum_actual", T.DecimalType(17, 3)), T.StructField("sum_predicted", T.DecimalType(17, 3)),
        T.StructField("sum_error", T.DecimalType(17, 3)), T.StructField(BATCH, T.StringType())]),
    "topic_codes": T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("stretch", T.LongType()), T.StructField("topic_code", T.LongType()),
        T.StructField(BATCH, T.StringType())]),
}
# Tables whose batch may have no rows. Each batch also writes a row of nulls there, which readers skip, so
# that a retry without rows still replaces what an earlier attempt wrote.
MAY_BE_EMPTY = ("fact_predictions", "live_partials", "raw_outcomes")
# Tables that only gain rows: a batch that runs again adds what is missing and replaces nothing.
GROWING = ("dim_country", "dim_date", "topic_codes")


class Warehouse:
    """Handle on a warehouse root folder.

    Tables live below ``<root>/<generation>/``. A reset starts a new, empty
    generation (and with it a new stream checkpoint), so earlier files are
    left in place rather than deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = self._current_generation()
        self.layers = current_layers(spark, self.folder())

    def _marker(self) -> str:
        return f"{self.root}/_generation"

    def _current_generation(self) -> str:
        if exists(self.spark, self._marker()):
            rows = self.spark.read.text(self._marker()).collect()
            if rows:
                return rows[0]["value"].strip()
        return "g0"

    def folder(self) -> str:
        return f"{self.root}/{self.generation}"

    def path(self, name: str, layer: str | None = None) -> str:
        """The folder of a table, in the newest layer if none is named."""
        return f"{self.folder()}/{self.layers[-1] if layer is None else layer}{name}"

    def refresh(self) -> "Warehouse":
        """Take up the layers that a compaction has switched in since this handle was opened."""
        self.layers = current_layers(self.spark, self.folder())
        return self

    def switch_layers(self, layers: list[str]) -> "Warehouse":
        """Let the warehouse consist of these layers from now on, oldest first."""
        self.layers = layers
        self.create()
        publish_layers(self.spark, self.folder(), layers)
        return self

    def checkpoint_path(self, name: str = "scoring") -> str:
        """Stream checkpoint folder belonging to the current generation."""
        return f"{self.root}/{self.generation}/_checkpoints/{name}"

    def create(self) -> "Warehouse":
        """Create any missing table as an empty folder; existing tables are kept."""
        for layer in self.layers:
            for name in SCHEMAS:
                path, fs = file_system(self.spark, self.path(name, layer))
                fs.mkdirs(path)
        return self

    def reset(self) -> "Warehouse":
        """Start a new empty generation: empty tables, new checkpoint, ids from the start."""
        number = int(self.generation.lstrip("g") or 0) + 1
        self.generation = f"g{number}"
        literal_frame(self.spark, [(self.generation,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(self._marker())
        return self.refresh().create()

    def read(self, name: str) -> DataFrame:
        """The rows of all layers; a batch that a newer layer holds again counts only there."""
        rows, replaced = None, []
        for layer in reversed(self.layers):
            own = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name, layer))
            if replaced:
                own = own.where(~F.col(BATCH).isin(replaced))
            rows = own if rows is None else rows.unionByName(own)
            if name not in GROWING and layer != self.layers[0]:
                replaced = replaced + self._batches(name, layer)
        return rows.where(F.col(SCHEMAS[name][0].name).isNotNull()) if name in MAY_BE_EMPTY else rows

    def _batches(self, name: str, layer: str) -> list[str]:
        """Keys of the batches written to a layer, from its folder names."""
        path, fs = file_system(self.spark, self.path(name, layer))
        folders = [entry.getPath().getName() for entry in fs.listStatus(path)]
        catalog = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        return [catalog.unescapePathName(f.split("=", 1)[1]) for f in folders if f.startswith(f"{BATCH}=")]

    def batches(self, name: str, prefix: str) -> list[str]:
        """Keys of a table's batches that begin with ``prefix``. Only merged layers need a look into their files."""
        found = {key for layer in self.layers for key in self._batches(name, layer) if key.startswith(prefix)}
        if len(self.layers) > 1:
            found |= {r[0] for r in self.read(name).where(F.col(BATCH).startswith(prefix)).select(BATCH).distinct().collect()}
        return sorted(found)

    def write(self, df: DataFrame, name: str) -> None:
        """Replace the batch partitions present in ``df`` (dynamic partition overwrite)."""
        (df.select(*SCHEMAS[name].names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path(name)))

    def replace_batch(self, df: DataFrame, name: str, key: str) -> None:
        """Replace all rows of batch ``key``, also when ``df`` is empty."""
        nothing = self.spark.range(1).select(*[F.lit(key if f.name == BATCH else None).cast(f.dataType).alias(f.name)
                                               for f in SCHEMAS[name]])
        self.write(df.select(*SCHEMAS[name].names).unionByName(nothing), name)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows and keep all that are there."""
        df.select(*SCHEMAS[name].names).write.mode("append").partitionBy(BATCH).parquet(self.path(name))

    def seed_dimensions(self, country: DataFrame, date: DataFrame, key: str = "seed") -> None:
        """Copy existing dimension rows (ids and creation times kept) into the warehouse."""
        self.write(country.select("country_id", "country_name", "created_at", F.lit(key).alias(BATCH)),
                   "dim_country")
        self.write(date.select("date_id", "full_date", "year", "month", "day", "quarter", "month_name",
                               "created_at", F.lit(key).alias(BATCH)), "dim_date")

    def import_tables(self, tables: WarehouseTables, key: str = "import") -> "Warehouse":
        """Load another store's four tables (ids kept) into this warehouse under one batch key."""
        raw = tables.raw
        self.write(raw.select("raw_event_id", "kafka_topic", "kafka_partition", "kafka_offset",
                              F.lit(None).cast("timestamp").alias("message_timestamp"), "event_payload_text",
                              "event_payload", F.col("received_at").cast("timestamp").alias("received_at"),
                              F.lit(key).alias(BATCH)), "raw_landing")
        self.write(raw.filter(F.col("processing_status") != RECEIVED).select(
            "raw_event_id", "processing_status", F.lit(None).cast("string").alias("error_field"), "error_message",
            F.col("processed_at").cast("timestamp").alias("processed_at"), F.lit(key).alias(BATCH)), "raw_outcomes")
        self.seed_dimensions(tables.country.withColumn("created_at", F.col("created_at").cast("timestamp")),
                             tables.date.withColumn("created_at", F.col("created_at").cast("timestamp")), key)
        self.write(tables.facts.select(
            "prediction_id", "raw_event_id", "country_id", "date_id", *DEFAULT_CONTRACT.features,
            "actual_score", "predicted_score", "prediction_error",
            F.col("prediction_timestamp").cast("timestamp").alias("prediction_timestamp"), "source_year",
            F.lit(key).alias(BATCH)), "fact_predictions")
        return self

    def raw_log(self) -> DataFrame:
        """The raw event log: landing joined to outcomes; no outcome yet means RECEIVED."""
        outcomes = self.read("raw_outcomes").drop(BATCH)
        return (self.read("raw_landing").drop(BATCH).join(outcomes, "raw_event_id", "left")
                .select("raw_event_id", "event_payload_text", "event_payload",
                        F.coalesce("processing_status", F.lit(RECEIVED)).alias("processing_status"),
                        "error_field", "error_message", "kafka_topic", "kafka_partition", "kafka_offset",
                        "message_timestamp", "received_at", "processed_at"))

    def tables(self) -> WarehouseTables:
        """The four tables in the shape the report operators read, as they are now."""
        self.refresh()
        return WarehouseTables(
            raw_log=self.raw_log(),
            country=self.read("dim_country").drop(BATCH),
            date=self.read("dim_date").drop(BATCH),
            facts=self.read("fact_predictions").drop(BATCH))

    def counts(self, names=("raw_events", "countries", "dates", "facts")) -> DataFrame:
        """Row counts of the four tables, one row each."""
        parts = [(names[0], "raw_landing"), (names[1], "dim_country"), (names[2], "dim_date"),
                 (names[3], "fact_predictions")]
        out = None
        for label, table in parts:
            part = self.read(table).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(label).alias("table_name"), "rows")
            out = part if out is None else out.unionByName(part)
        return out


def scored_messages(wh: Warehouse) -> DataFrame:
    """One row per landed position with its status, field and stored values."""
    landing = wh.read("raw_landing").select("raw_event_id", F.col("kafka_topic").alias("topic"),
                                            F.col("kafka_partition").alias("partition"),
                                            F.col("kafka_offset").alias("offset"))
    outcomes = wh.read("raw_outcomes").select("raw_event_id", "processing_status", "error_field")
    facts = wh.read("fact_predictions").drop(BATCH, "prediction_id", "date_id", "prediction_timestamp")
    country = bounded_broadcast(wh.read("dim_country").select("country_id", "country_name"))
    joined = (landing.join(outcomes, "raw_event_id", "left").join(facts, "raw_event_id", "left")
              .join(country, "country_id", "left"))
    return joined.select(
        "topic", "partition", "offset", "raw_event_id",
        F.coalesce("processing_status", F.lit(RECEIVED)).alias("processing_status"), "error_field",
        "country_name", "source_year", *DEFAULT_CONTRACT.features, "actual_score", "predicted_score",
        "prediction_error")
