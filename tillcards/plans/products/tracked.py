"""Store coverage and sales gaps for tracked products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from tillcards.functions.dates import month_start
from tillcards.operators.products import pivot_quantities, quantity_column
from tillcards.operators.sales import STORE_DAY_KEYS
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def tracked_product_reach(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tracked product's monthly units and the share of trading stores that sold it.

    Products with no sales still get a row. Units from stores with no till session in the month
    are excluded.
    """
    inputs = Inputs(spark, source)
    codes = settings.tracked_products
    store_month = ["store", month_start("billdate").alias("month_start")]
    bills = F.sum("billnumber").alias("bills")
    trading_stores = inputs.sales(["billnumber"]).groupBy(*store_month).agg(bills)
    quantities = pivot_quantities(inputs.products(codes), codes, by=store_month)
    product_structs = [
        struct(
            lit(code).cast("bigint").alias("productcode"),
            zeroifnull(quantity_column(code)).alias("units"),
        )
        for code in codes
    ]
    store_count = count("*")
    selling_count = count_if(col("units") > 0)
    units = F.sum("units")
    return (
        trading_stores.join(quantities, ["store", "month_start"], "left")
        .select("month_start", "bills", inline(array(*product_structs)))
        .groupBy("month_start", "productcode")
        .agg(
            store_count.alias("trading_stores"),
            selling_count.alias("selling_stores"),
            units.alias("quantity"),
            (selling_count / store_count).alias("reach"),
            try_divide(units * 1000, F.sum("bills")).alias("units_per_1000_bills"),
        )
    )


def tracked_product_gaps(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_gap_days: int = 14,
) -> DataFrame:
    """Find stores with at least `min_gap_days` trading days since last selling a tracked product.

    If a store never sold the product, all of its trading days count toward the gap.
    """
    inputs = Inputs(spark, source, Span(end=settings.report_date))
    codes = settings.tracked_products
    # Deduplicate before collect_list to bound each store's array by the number of calendar days.
    stores = (
        inputs.sales([])
        .select(*STORE_DAY_KEYS)
        .distinct()
        .groupBy("store")
        .agg(collect_list("billdate").alias("trading_days"))
    )
    product_sales = (
        inputs.products(codes)
        .filter("quantity > 0")
        .groupBy("store", "productcode")
        .agg(
            F.max("billdate").alias("last_sold"),
            count_distinct("billdate").alias("days_sold"),
        )
    )
    last_sold = col("last_sold")
    gap_days = F.filter(
        "trading_days", lambda day: last_sold.isNull() | (day > last_sold)
    )
    return (
        stores.withColumn(
            "productcode", explode(lit(list(codes)).cast("array<bigint>"))
        )
        .join(product_sales, ["store", "productcode"], "left")
        .select(
            "store",
            "productcode",
            last_sold,
            zeroifnull("days_sold").alias("days_sold"),
            size(gap_days).cast("bigint").alias("dry_days"),
        )
        .filter(col("dry_days") >= min_gap_days)
    )
