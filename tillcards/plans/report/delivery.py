"""Resolve card recipients and queue their notification messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.operators import recipients
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.cards import get_expected_cards
from tillcards.session import materialize, resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.outbox import queue_messages
from tillcards.sources.warehouse import Source, Warehouse


def recipient_directory(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one phone number per card key, from the latest store and employee master records.

    Missing numbers use the fallback. An employee takes precedence over a store with the same key.
    """
    warehouse = Warehouse(spark, source)
    stores = warehouse.table("store_master")
    employees = warehouse.table("employeedata")
    return recipients.recipient_directory(stores, employees, settings).drop("src_order")


def message_outbox(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Build one message per recipient, with a link to their card. Nothing is sent.

    All messages are returned; those that have a card overwrite the outbox for the report date.
    """
    warehouse = Warehouse(spark, source)
    directory = recipient_directory(spark, warehouse, settings)
    cards = get_expected_cards(Inputs(spark, warehouse), settings)
    messages = materialize(recipients.build_messages(directory, cards, settings))
    queue_messages(messages, resolve_output_dir(spark, output), settings.report_date)
    return messages
