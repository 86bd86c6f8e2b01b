"""Build the recipient phone directory and the outbound card messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillcards.functions import ColumnOrName, as_column
from tillcards.functions.codes import lookup_alias, phone_text
from tillcards.functions.messages import card_location, message_json
from tillcards.operators.card_layouts import EMPLOYEE, STORE
from tillcards.operators.picking import last_per_key
from tillcards.settings import Settings

# Duplicate keys are resolved by highest priority, then by latest entry.
STORE_PRIORITY, EMPLOYEE_PRIORITY, ALIAS_PRIORITY = range(3)


def store_contacts(store_master_df: DataFrame, settings: Settings) -> DataFrame:
    """Build candidate contacts from store entries, keyed by branch name."""
    return _build_contacts(
        store_master_df, STORE, STORE_PRIORITY, "branch", "phonenumber", settings
    )


def employee_contacts(employee_master_df: DataFrame, settings: Settings) -> DataFrame:
    """Build candidate contacts keyed by employee code and, for aliases, also by canonical code."""
    canonical_code = lookup_alias("empcode", settings.code_aliases)
    direct_df = _build_contacts(
        employee_master_df,
        EMPLOYEE,
        EMPLOYEE_PRIORITY,
        "empcode",
        "wtspnumber",
        settings,
    )
    aliased_df = _build_contacts(
        employee_master_df,
        EMPLOYEE,
        ALIAS_PRIORITY,
        canonical_code,
        "wtspnumber",
        settings,
    )
    return direct_df.union(aliased_df)


def deduplicate_contacts(contacts_df: DataFrame) -> DataFrame:
    """Return the highest-priority contact per key as `card_key, kind, phone, src_order`.

    Uses a single aggregation that is independent of arrival order, so it also supports streaming.
    """
    return last_per_key(contacts_df, ["card_key"], ["priority", "src_order"]).drop(
        "priority"
    )


def recipient_directory(
    store_master_df: DataFrame, employee_master_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return one phone number per card key from both master tables, using exact string keys."""
    store_contacts_df = store_contacts(store_master_df, settings)
    return deduplicate_contacts(
        store_contacts_df.union(employee_contacts(employee_master_df, settings))
    )


def build_messages(
    directory_df: DataFrame, cards_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build one message per directory entry, with `has_card` set if the linked card exists."""
    card_keys_df = cards_df.select("card_key", lit(True).alias("has_card")).distinct()
    recipients_df = (
        directory_df.join(card_keys_df, "card_key", "left")
        .fillna(False, ["has_card"])
        .withColumns(card_location("card_key", settings.card_base_url))
    )
    return recipients_df.select(
        lit(settings.report_date).alias("report_date"),
        "card_key",
        "phone",
        "has_card",
        "filename",
        "url",
        message_json("phone", "url", "filename", settings.campaign).alias("payload"),
    )


def _build_contacts(
    master_df: DataFrame,
    kind: str,
    priority: int,
    key_col: ColumnOrName,
    phone_col: str,
    settings: Settings,
) -> DataFrame:
    contacts_df = master_df.select(
        as_column(key_col).alias("card_key"),
        lit(kind).alias("kind"),
        coalesce(phone_text(phone_col), lit(settings.fallback_phone)).alias("phone"),
        "src_order",
        lit(priority).alias("priority"),
    )
    return contacts_df.filter("card_key != ''")
