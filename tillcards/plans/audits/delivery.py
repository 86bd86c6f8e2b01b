"""Audits for undeliverable and misrouted cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillcards.functions.codes import is_valid_phone
from tillcards.operators.card_layouts import EMPLOYEE, STORE
from tillcards.operators.cards import deduplicate_cards
from tillcards.operators.joins import join_summary
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.cards import get_expected_cards
from tillcards.plans.report.delivery import recipient_directory
from tillcards.session import materialize
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source, Warehouse


def undelivered_cards(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stores and employees whose card will not be delivered, with the first matching reason.

    Reasons are checked in order: the card is dropped in a key collision ('overwritten'), the key is
    missing from the recipient directory ('no_recipient'), the key maps to a recipient of the other
    `kind` ('wrong_recipient'), or the recipient has no phone number ('fallback_phone').
    """
    warehouse = Warehouse(spark, source)
    expected = materialize(get_expected_cards(Inputs(spark, warehouse), settings))
    published = deduplicate_cards(expected).selectExpr(
        "card_key", "struct(kind, store) AS published"
    )
    recipients = recipient_directory(spark, warehouse, settings).withColumnRenamed(
        "kind", "entry_kind"
    )
    reason = (
        when(struct("kind", "store") != col("published"), "overwritten")
        .when(col("phone").isNull(), "no_recipient")
        .when(col("entry_kind") != col("kind"), "wrong_recipient")
        .when(col("phone") == settings.fallback_phone, "fallback_phone")
    )
    return (
        join_summary(
            expected, published.join(recipients, "card_key", "left"), ["card_key"]
        )
        .select("kind", "store", "card_key", reason.alias("reason"), "phone")
        .filter("reason IS NOT NULL")
    )


def shared_phones(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find phone numbers that are shared by several recipients, malformed or the fallback number.

    Aliases are excluded because an alias and its canonical code identify the same employee.
    """
    kind, phone = col("kind"), col("phone")
    is_alias = (kind == EMPLOYEE) & col("card_key").isin(list(settings.code_aliases))
    problem = (
        when(phone == settings.fallback_phone, "fallback")
        .when(~is_valid_phone(phone), "malformed")
        .when(count("*") > 1, "shared")
    )
    return (
        recipient_directory(spark, source, settings)
        .filter(~is_alias)
        .groupBy(phone)
        .agg(
            count_if(kind == STORE).alias("store_entries"),
            count_if(kind == EMPLOYEE).alias("employee_entries"),
            F.min("card_key").alias("first_key"),
            F.max("card_key").alias("last_key"),
            problem.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )
