"""Offer and OTC assortment analysis: best sellers, ABC classification and product name history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tillcards.functions.dates import month_start, week_start
from tillcards.operators.joins import join_summary
from tillcards.operators.ordering import with_global_running_sum
from tillcards.operators.picking import top_n_per_key
from tillcards.operators.products import clean_product_rows
from tillcards.plans.inputs import Inputs
from tillcards.session import materialize
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source

# A product is in a class if higher-ranked products account for less than this percentage of units.
CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_CLASS = "C"


def top_products_per_store(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 5,
) -> DataFrame:
    """Return the best-selling products per store and month, with their share of units sold.

    Products with zero or negative quantity net of refunds are excluded from ranks and shares.
    """
    store_month = ["store", "month_start"]
    products = (
        Inputs(spark, source)
        .products()
        .groupBy("store", month_start("billdate").alias("month_start"), "productcode")
        .agg(F.sum("quantity").alias("quantity"))
        .filter("quantity > 0")
    )
    top_products = top_n_per_key(
        products, store_month, [desc("quantity"), "productcode"], count
    )
    totals = products.groupBy(*store_month).agg(
        F.sum("quantity").alias("store_quantity")
    )
    return top_products.join(totals, store_month).select(
        *store_month,
        "place",
        "productcode",
        "quantity",
        (col("quantity") / col("store_quantity")).alias("unit_share"),
        col("productcode").isin(*settings.tracked_products).alias("tracked"),
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by units sold and assign ABC classes, to help choose which ones to track."""
    products = (
        Inputs(spark, source)
        .products()
        .groupBy("productcode")
        .agg(
            F.sum("quantity").alias("quantity"), count_distinct("store").alias("stores")
        )
        .filter("quantity > 0")
    )
    ranked = with_global_running_sum(
        products, [desc("quantity"), "productcode"], "quantity"
    )
    running_sum = col("running_sum")
    total = col("total")
    prior_sum = running_sum - col("quantity")
    classes = [
        when(prior_sum * 100 < total * threshold, name)
        for name, threshold in CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        "productcode",
        "place",
        "quantity",
        "stores",
        (running_sum / total).alias("cumulative_share"),
        coalesce(*classes, lit(DEFAULT_CLASS)).alias("abc_class"),
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Return products that make up about `share` or more of a week's rows in the product feed.

    Builds a fixed-size frequent-items sketch per week in a single pass, with an error below a
    fifth of `share`. All products that reach `share` are returned, and none below half of it.
    """
    products = clean_product_rows(Inputs(spark, source).raw("offer_otc_sale"))
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    sketch = expr(f"approx_top_k(productcode, {top_k}, {max_items_tracked})")
    return (
        products.groupBy(week_start("billdate").alias("week_start"))
        .agg(F.count("*").alias("week_rows"), sketch.alias("counts"))
        .select("*", inline("counts").alias("productcode", "estimated_rows"))
        .filter(col("estimated_rows") >= col("week_rows") * (0.75 * share))
        .select("week_start", "productcode", "week_rows", "estimated_rows")
    )


def product_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """List name variants for product codes with multiple names, which break reporting by name.

    `is_main` flags the most frequent name for each code.
    """
    name_stats = materialize(
        Inputs(spark, source)
        .products()
        .filter("productname IS NOT NULL")
        .groupBy("productcode", "productname")
        .agg(
            F.min("billdate").alias("first_date"),
            F.max("billdate").alias("last_date"),
            F.count("*").alias("row_count"),
            count_distinct("store").alias("stores"),
        )
    )
    main_name = min_by("productname", struct(-col("row_count"), "productname"))
    code_stats = name_stats.groupBy("productcode").agg(
        F.count("*").alias("names"), main_name.alias("main")
    )
    return join_summary(
        name_stats, code_stats.filter("names > 1"), ["productcode"]
    ).selectExpr(*name_stats.columns, "productname = main AS is_main")
