"""Steps that format scorecard rows and publish them as cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions.display import iso_date_text, long_date_text, money_text
from tillcards.operators.card_layouts import build_store_layout
from tillcards.operators.cards import format_metrics
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.cards import build_and_publish_cards
from tillcards.plans.report.scorecards import store_scorecard
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.cards import build_manifest
from tillcards.sinks.site import get_live_release, release_site, site_files
from tillcards.sources.warehouse import Source


def format_report_date(spark: SparkSession, source: Source) -> DataFrame:
    """Format each sales date for display on store and employee cards."""
    sales_dates = Inputs(spark, source).sales([]).select("billdate").distinct()
    return sales_dates.withColumns(
        {
            "store_text": long_date_text("billdate"),
            "employee_text": iso_date_text("billdate"),
        }
    )


def format_money(spark: SparkSession, source: Source) -> DataFrame:
    """Format each store-day's sales amount for display on a card."""
    store_days = Inputs(spark, source).store_days(["amount"])
    return store_days.withColumn("amount_text", money_text("amount"))


def format_money_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Format all monetary columns of the store scorecard for display on a card."""
    money_metrics = [
        metric
        for metric in build_store_layout(settings).metrics
        if metric.text is money_text
    ]
    formatted_cols = format_metrics(money_metrics)
    return (
        store_scorecard(spark, source, settings)
        .withColumns(formatted_cols)
        .select("store", *formatted_cols)
    )


def publish_snapshot(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the report date's cards, replacing all previous cards, and return the manifest."""
    cards = build_and_publish_cards(
        spark, source, settings, resolve_output_dir(spark, output)
    )
    return build_manifest(cards, settings.card_base_url)


def write_cards(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the cards, release them as files in `<output>/site`, and return the file listing."""
    output = resolve_output_dir(spark, output)
    release_site(
        build_and_publish_cards(spark, source, settings, output),
        output,
        settings.card_base_url,
    )
    return _list_site_files(spark, output).drop("size_bytes")


def list_cards(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """List the card files in `<output>/site`, writing them first only if no live release exists."""
    output = resolve_output_dir(spark, output)
    if not get_live_release(spark, output):
        write_cards(spark, source, settings, output)
    return _list_site_files(spark, output)


def _list_site_files(spark: SparkSession, output: str) -> DataFrame:
    files = site_files(spark, output).withColumnRenamed("stored_as", "filename")
    return files.select(
        "card_key", "kind", "store", "filename", "size_bytes", "renamed"
    )
