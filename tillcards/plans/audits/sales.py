"""Audits for the impact of late-arriving, duplicate and unmatched sales rows on the reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    when,
    zeroifnull,
)

from tillcards.functions.codes import integer_code
from tillcards.functions.numbers import finite_or_zero, sum_if, sums, truncated_or_zero
from tillcards.operators.card_layouts import EMPLOYEE, STORE
from tillcards.operators.products import dated_products
from tillcards.operators.sales import STORE_DAY_KEYS, filter_valid_store_days
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def late_sales_restatement(
    spark: SparkSession, source: Source, report_hour: int = 6
) -> DataFrame:
    """Find store-days with sales rows that arrived after the next morning's report run.

    `card_missed` flags the days on which the store should have received a card but did not.
    """
    loaded_at = col("loaded_at")
    is_late = (loaded_at - lit(timedelta(hours=report_hour))).cast("date") > col(
        "billdate"
    )
    daily_totals = (
        Inputs(spark, source)
        .sales(["amount"])
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            sum_if(~is_late, "amount").alias("reported_amount"),
            F.sum("amount").alias("final_amount"),
            count_if(is_late).alias("late_rows"),
            datediff(F.max(loaded_at).cast("date"), "billdate").alias("max_delay_days"),
        )
    )
    card_missed = expr("reported_amount <= 0 AND final_amount > 0")
    return daily_totals.filter("late_rows > 0").withColumn("card_missed", card_missed)


def repeated_sales_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Find store-days with duplicate rows and report their sales before and after deduplication.

    Rows are duplicates if they match on every column except `loaded_at`.
    """
    sales = filter_valid_store_days(Inputs(spark, source).raw("sales_details")).drop(
        "loaded_at"
    )
    distinct_sales = sales.groupBy(*sales.columns).agg(count("*").alias("copies"))
    amount = truncated_or_zero("amount")
    copies = col("copies")
    daily_totals = distinct_sales.groupBy(*STORE_DAY_KEYS).agg(
        F.sum(copies).alias("row_count"),
        F.sum(copies - 1).alias("extra_rows"),
        F.sum(amount * copies).alias("amount"),
        F.sum(amount).alias("amount_once"),
    )
    return daily_totals.filter("extra_rows > 0")


def unknown_codes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize sales for store and employee codes that are missing from the master tables."""
    inputs = Inputs(spark, source)
    sales_by_code = (
        inputs.sales(["amount"])
        .groupingSets([["store"], ["empcode"]], "store", "empcode")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("amount"),
            F.min("billdate").alias("first_date"),
            F.max("billdate").alias("last_date"),
        )
        .select(
            when(col("store").isNull(), EMPLOYEE).otherwise(STORE).alias("kind"),
            coalesce(col("store").cast("string"), "empcode").alias("code"),
            "row_count",
            "amount",
            "first_date",
            "last_date",
        )
        .filter("code IS NOT NULL")
    )
    store_codes = inputs.stores().select(
        lit(STORE).alias("kind"), col("store").alias("number")
    )
    known_codes = store_codes.union(
        inputs.roster(settings).select(lit(EMPLOYEE), "empcode")
    )
    with_join_key = sales_by_code.withColumn("number", integer_code("code"))
    return with_join_key.join(known_codes, ["kind", "number"], "left_anti").drop(
        "number"
    )


def product_feed_reconciliation(
    spark: SparkSession, source: Source, tolerance: float = 0.001
) -> DataFrame:
    """Find store-days where offer and OTC units differ between the product and sales feeds."""
    inputs = Inputs(spark, source)
    units = (finite_or_zero("offerqty") + finite_or_zero("otcqty")).alias("sales_units")
    sales = filter_valid_store_days(inputs.raw("sales_details")).select(
        *STORE_DAY_KEYS, units
    )
    products = filter_valid_store_days(dated_products(inputs.raw("offer_otc_sale")))
    unioned = sales.unionByName(
        products.selectExpr(*STORE_DAY_KEYS, "quantity AS product_units"),
        allowMissingColumns=True,
    )
    daily_totals = unioned.groupBy(*STORE_DAY_KEYS).agg(
        *sums(["sales_units", "product_units"])
    )
    status = (
        when(col("product_units").isNull(), "no_product_rows")
        .when(col("sales_units").isNull(), "no_sales_rows")
        .otherwise("differs")
    )
    abs_diff = F.abs(zeroifnull("sales_units") - zeroifnull("product_units"))
    return daily_totals.filter(abs_diff > tolerance).withColumn("status", status)
