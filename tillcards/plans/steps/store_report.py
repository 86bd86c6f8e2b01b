"""Steps that transform cleaned rows into the store scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions.numbers import sums
from tillcards.operators import targets
from tillcards.operators.masters import with_store_details
from tillcards.operators.period_totals import period_columns
from tillcards.operators.products import quantity_column
from tillcards.operators.sales import get_measure_columns
from tillcards.operators.scorecards import SUMMED_TARGETS, selling_stores
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.scorecards import compute_store_totals
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def join_target_components(spark: SparkSession, source: Source) -> DataFrame:
    """Join company sales targets to category targets by store and day."""
    inputs = Inputs(spark, source)
    return targets.with_category_targets(
        inputs.company_targets(), inputs.category_targets()
    )


def union_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Union company and franchise targets, before missing targets are filled with 0."""
    franchise_targets = Inputs(spark, source).franchise_targets()
    return targets.union_target_feeds(
        join_target_components(spark, source), franchise_targets
    )


def fill_zero(spark: SparkSession, source: Source) -> DataFrame:
    """Return all target rows with null category targets filled with 0 for aggregation."""
    return union_targets(spark, source).fillna(0, targets.CATEGORY_TARGETS)


def filter_products(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter product rows to the tracked products."""
    return Inputs(spark, source).products(settings.tracked_products)


def join_product_quantities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each store-day's sales to its tracked-product units."""
    return Inputs(spark, source).store_days_with_products(settings)


def join_targets_actuals(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join target rows to sales by store and day."""
    inputs = Inputs(spark, source)
    return targets.join_actuals(
        targets.unified_targets(inputs.target_feeds()), inputs.store_days()
    )


def filter_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter till sessions to the report date."""
    return Inputs(spark, source, settings.periods.day).sales()


def filter_mtd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter till sessions to the month-to-date period."""
    return Inputs(spark, source, settings.periods.mtd).sales()


def filter_lmtd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter till sessions to the last-month-to-date period."""
    return Inputs(spark, source, settings.periods.lmtd).sales()


def agg_store_mtd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate month-to-date targets and sales by store, before integer truncation."""
    return _aggregate_store_range(spark, source, settings, settings.periods.mtd)


def agg_store_lmtd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate last-month-to-date targets and sales by store, before integer truncation."""
    return _aggregate_store_range(spark, source, settings, settings.periods.lmtd)


def join_store_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return store totals for the three periods in wide format, before stores are filtered out."""
    return compute_store_totals(Inputs.for_report(spark, source, settings), settings)


def coerce_integers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return integer totals for the fractional measures, which are truncated only after summing."""
    fractional_cols = [
        "offertarget",
        "otctarget",
        *map(quantity_column, settings.tracked_products),
    ]
    return join_store_periods(spark, source, settings).select(
        "store", *period_columns(fractional_cols)
    )


def filter_positive_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter period totals to stores with positive sales on the report date."""
    return selling_stores(join_store_periods(spark, source, settings))


def join_store_master(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join the reported stores' sales to the store master, adding names and the `store_entry` key."""
    reported_stores = filter_positive_sales(spark, source, settings)
    amounts = reported_stores.select("store", *period_columns(["amount"]))
    return with_store_details(
        amounts, Inputs(spark, source).stores(), keep_unknown=True
    )


def drop_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `join_store_master` rows without `store_entry`, which distinguishes apparent duplicates."""
    return join_store_master(spark, source, settings).drop("store_entry")


def _aggregate_store_range(
    spark: SparkSession, source: Source, settings: Settings, dates: Span
) -> DataFrame:
    inputs = Inputs(spark, source, dates)
    actuals = inputs.store_days_with_products(settings)
    store_days = targets.join_weighted_actuals(
        targets.aggregate_targets(inputs.target_feeds()), actuals
    )
    return store_days.groupBy("store").agg(
        *sums([*SUMMED_TARGETS, *get_measure_columns(actuals)])
    )
