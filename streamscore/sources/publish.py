"""Publishing observations as JSON messages, to Kafka or to a Parquet folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamscore.contract import DEFAULT_CONTRACT, Contract


def event_json(contract: Contract = DEFAULT_CONTRACT) -> Column:
    """One JSON object per row: country as text, year as integer, numbers as doubles."""
    return F.to_json(F.struct(F.col(contract.country).cast("string").alias(contract.country),
                              F.col(contract.year).cast("int").alias(contract.year),
                              *[F.col(f).cast("double").alias(f) for f in contract.numbers]))


def to_messages(observations: DataFrame, topic: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Keyless UTF-8 messages (topic, key, value)."""
    return observations.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                               F.encode(event_json(contract), "UTF-8").alias("value"))


def publish(observations: DataFrame, target: str, topic: str, contract: Contract = DEFAULT_CONTRACT,
            kafka_servers: str | None = None) -> None:
    """Write one message per observation to a Kafka topic, or to a Parquet folder."""
    messages = to_messages(observations, topic, contract)
    if kafka_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers) \
            .option("topic", topic).save()
    else:
        messages.write.mode("overwrite").parquet(target)


def as_delivered(messages: DataFrame) -> DataFrame:
    """Messages published to a folder, in the form a bus delivers them: with position and time."""
    return messages.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                           F.current_timestamp().alias("timestamp"), "key", "value")


def decode_messages(messages: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Parse published message values back into observation columns."""
    schema = T.StructType([T.StructField(contract.country, T.StringType()),
                           T.StructField(contract.year, T.IntegerType()),
                           *[T.StructField(f, T.DoubleType()) for f in contract.numbers]])
    parsed = F.from_json(F.decode(F.col("value"), "UTF-8"), schema)
    return messages.select(parsed.alias("m")).select("m.*")
