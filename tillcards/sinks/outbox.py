"""The outbox of pending messages, stored as JSON Lines and partitioned by report date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcards.sinks.tables import date_partition

OUTBOX = "outbox"
OUTBOX_SCHEMA = "card_key string, phone string, filename string, url string, payload string, report_date date"


def queue_messages(messages_df: DataFrame, output: str, report_date: date) -> None:
    """Overwrite only the `report_date` outbox partition with the messages that have a card."""
    queued_df = messages_df.filter("has_card").drop("has_card", "report_date")
    queued_df.write.json(
        f"{output}/{date_partition(OUTBOX, report_date)}", mode="overwrite"
    )


def read_outbox(spark: SparkSession, output: str) -> DataFrame:
    """Read the queued messages for all report dates."""
    return spark.read.json(f"{output}/{OUTBOX}", OUTBOX_SCHEMA, mode="FAILFAST")
