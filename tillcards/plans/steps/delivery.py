"""Delivery steps: resolve recipients from the master tables and queue messages in the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions import messages
from tillcards.functions.codes import phone_text
from tillcards.operators import recipients
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.cards import get_expected_cards
from tillcards.plans.report.delivery import message_outbox, recipient_directory
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.outbox import read_outbox
from tillcards.sources.warehouse import Source, Warehouse


def clean_phone(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each employee record's phone number to digits, or null if missing or invalid."""
    employees = Warehouse(spark, source).table("employeedata")
    return employees.select(
        "src_order", "empcode", phone_text("wtspnumber").alias("phone")
    )


def fill_default_contact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a contact for each store record, filling missing phone numbers with the fallback."""
    return recipients.store_contacts(
        Warehouse(spark, source).table("store_master"), settings
    )


def dedup_last(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate store contacts, keeping the latest for each branch name."""
    return recipients.deduplicate_contacts(
        fill_default_contact(spark, source, settings)
    )


def alias_recipients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build deduplicated employee contacts, also listing each alias's phone under its canonical code."""
    employees = Warehouse(spark, source).table("employeedata")
    return recipients.deduplicate_contacts(
        recipients.employee_contacts(employees, settings)
    )


def merge_directories(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge store and employee contacts, showing which master record was retained for each key."""
    warehouse = Warehouse(spark, source)
    stores = warehouse.table("store_master")
    employees = warehouse.table("employeedata")
    return recipients.recipient_directory(stores, employees, settings)


def card_location(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the expected cards with the filename and URL derived from each card key."""
    expected_cards = get_expected_cards(Inputs(spark, source), settings)
    return expected_cards.withColumns(
        messages.card_location("card_key", settings.card_base_url)
    )


def message_json(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the JSON message payload for every directory entry, whether or not it has a card."""
    location = messages.card_location("card_key", settings.card_base_url)
    payload = messages.message_json("phone", campaign=settings.campaign, **location)
    return recipient_directory(spark, source, settings).select(
        "card_key", payload.alias("payload")
    )


def write_outbox(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Queue the day's messages and return the outbox as a sender would read it."""
    output = resolve_output_dir(spark, output)
    message_outbox(spark, source, settings, output)
    return read_outbox(spark, output)
