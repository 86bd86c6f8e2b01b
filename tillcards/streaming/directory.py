"""Builds the recipient directory from master data streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillcards.operators.recipients import recipient_directory
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.keyed_table import KeyedTable
from tillcards.sources.warehouse import Source
from tillcards.streaming.base import AggregatingJob


class RecipientDirectory(AggregatingJob):
    """Runs the daily job's directory aggregation on streams, so both give the same result."""

    name = "recipient_directory"
    arrival = "src_order"
    inputs = {
        "store_master": ("src_order", "branch", "phonenumber"),
        "employeedata": ("src_order", "empcode", "wtspnumber"),
    }

    def __init__(self, spark: SparkSession, output: str, settings: Settings) -> None:
        super().__init__(spark, output)
        schema = "card_key string, kind string, phone string, src_order bigint"
        self.table = KeyedTable(spark, f"{self.folder}/entries", schema, ["card_key"])
        self.settings = settings

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return recipient_directory(
            streams["store_master"], streams["employeedata"], self.settings
        )


def stream_recipient_directory(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update the recipient directory as store and employee records arrive, in any order."""
    return RecipientDirectory(spark, resolve_output_dir(spark, output), settings).run(
        source, inbox
    )
