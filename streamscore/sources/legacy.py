"""The legacy score warehouse: raw event log, facts and the two dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streamscore.sources.tables import read_table

RAW_COLUMNS = ["raw_event_id", "processing_status", "error_message", "kafka_topic", "kafka_partition",
               "kafka_offset", "received_at", "processed_at", "event_payload_text", "event_payload"]


@dataclass
class WarehouseTables:
    """The four warehouse tables as DataFrames.

    ``raw`` holds one row per raw event: a retried load may have written a raw
    row twice, identical in every column, so rows are made distinct by id.
    """

    raw_log: DataFrame
    country: DataFrame
    date: DataFrame
    facts: DataFrame

    @property
    def raw(self) -> DataFrame:
        return self.raw_columns(*RAW_COLUMNS)

    def raw_columns(self, *columns: str, where=None) -> DataFrame:
        """One row per raw event with only ``columns`` (which must include raw_event_id).

        Rows repeating an id are identical copies, so the distinct projection
        keeps one row per event as a hash aggregate over the pruned columns; an
        optional filter is applied first and reaches the Parquet scan.
        """
        rows = self.raw_log if where is None else self.raw_log.filter(where)
        return rows.select(*columns).distinct()


def read_legacy(spark: SparkSession, base: str) -> WarehouseTables:
    """Read the legacy warehouse tables stored below ``base``."""
    return WarehouseTables(
        raw_log=read_table(spark, base, "raw_event_log"),
        country=read_table(spark, base, "country_dim"),
        date=read_table(spark, base, "date_dim"),
        facts=read_table(spark, base, "prediction_facts"),
    )
