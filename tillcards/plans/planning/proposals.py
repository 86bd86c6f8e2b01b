"""Daily target phasing and product recommendations for an upcoming month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from tillcards.models.phasing import phase_targets
from tillcards.models.suggestions import CLUSTERS, PROFILE_SLOTS, suggest_products
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def day_target_phasing(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    iterations: int = 20,
) -> DataFrame:
    """Redistribute next month's daily targets to follow each store's weekly seasonality.

    Each store's monthly total is preserved, and each daily total approaches the chain's plan.
    Days are seeded with the store's mean sales for that weekday, or 1 if that is null or below 1.
    """
    periods = settings.periods
    weekday = F.weekday("billdate").alias("weekday")
    weekday_means = (
        Inputs(spark, source, Span(end=periods.this_month.end))
        .store_days(["amount"])
        .groupBy("store", weekday)
        .agg(avg("amount").alias("usual"))
    )
    seeded_targets = (
        Inputs(spark, source, periods.next_month)
        .day_targets()
        .filter("target > 0")
        .select("store", col("billdate").alias("target_date"), "target", weekday)
        .join(weekday_means, ["store", "weekday"], "left")
        .withColumn("seed", greatest("usual", lit(1.0)))
    )
    return phase_targets(seeded_targets, iterations)


def store_product_suggestions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 10,
    clusters: int = CLUSTERS,
    profile_slots: int = PROFILE_SLOTS,
) -> DataFrame:
    """Recommend offer and OTC products that each store has not sold yet but is likely to sell.

    Trains on the months before the report month. `sold_next_month` indicates whether the store
    then sold the product in the report month. See `suggest_products` for the model parameters.
    """
    periods = settings.periods
    inputs = Inputs(spark, source, Span(end=periods.last_month.end))
    actuals = _get_sold_products(inputs.during(periods.this_month)).withColumn(
        "sold", lit(True)
    )
    return (
        suggest_products(_get_sold_products(inputs), count, clusters, profile_slots)
        .join(actuals, ["store", "productcode"], "left")
        .selectExpr(
            "store",
            "place",
            "productcode",
            "score",
            "sold IS NOT NULL AS sold_next_month",
        )
    )


def _get_sold_products(inputs: Inputs) -> DataFrame:
    return (
        inputs.products()
        .filter("quantity > 0")
        .select("store", "productcode")
        .distinct()
    )
