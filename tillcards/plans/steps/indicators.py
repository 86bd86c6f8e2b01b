"""Steps that compute each store KPI for the three periods, alongside its input measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions import numbers
from tillcards.operators.indicators import INDICATORS, with_indicators
from tillcards.operators.period_totals import period_columns
from tillcards.plans.inputs import Inputs
from tillcards.plans.steps.store_report import join_store_periods
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def safe_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute unrounded sales per unit by store-day: 0 for 0/0, null for any other division by zero."""
    store_days = Inputs(spark, source).store_days(["amount", "quantity"])
    return store_days.withColumn("ratio", numbers.safe_ratio("amount", "quantity"))


def round_half_even(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per unit by store-day, before and after rounding to two decimal places."""
    return safe_ratio(spark, source).withColumn(
        "rounded", numbers.round_half_even("ratio", 2)
    )


def kpi_aov(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute average order value (sales per bill)."""
    return _compute_indicator("aov", spark, source, settings)


def kpi_achievement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute sales as a percentage of target."""
    return _compute_indicator("achievement", spark, source, settings)


def kpi_new_customer_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the percentage of sales from new customers."""
    return _compute_indicator("newcustcontri", spark, source, settings)


def kpi_offer_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the percentage of sales from offers."""
    return _compute_indicator("offercontri", spark, source, settings)


def kpi_otc_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the percentage of sales from over-the-counter products."""
    return _compute_indicator("otccontri", spark, source, settings)


def kpi_target_delta(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute target minus sales. A positive value indicates a shortfall."""
    return _compute_indicator("salesdelta", spark, source, settings)


def kpi_asp(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute average selling price (sales per unit)."""
    return _compute_indicator("asp", spark, source, settings)


def kpi_basket_size(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute basket size (units per bill)."""
    return _compute_indicator("basketsize", spark, source, settings)


def kpi_generic_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the percentage of sales from generics."""
    return _compute_indicator("genericcontri", spark, source, settings)


def _compute_indicator(
    name: str, spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    _, *measures = INDICATORS[name]
    totals = join_store_periods(spark, source, settings).select(
        "store", *period_columns(measures)
    )
    return with_indicators(totals, [name], truncate_day_aov=True)
