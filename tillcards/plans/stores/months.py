"""Monthly store reports: month close, current-month run rate and month-over-month change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    month,
    struct,
    try_divide,
    when,
    year,
)

from tillcards.functions.dates import count_distinct_days_in_month, month_start
from tillcards.functions.numbers import percent_of_positive, sum_if, sums
from tillcards.operators.indicators import unrounded_indicators
from tillcards.operators.period_totals import (
    TO_DATE_PERIODS,
    with_period_flags,
    period_columns,
    period_sums,
)
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source

# Maps each category to its target column and actual sales column.
CATEGORIES = {
    "offer": ("offertarget", "offersale"),
    "otc": ("otctarget", "otcsale"),
    "generic": ("generictarget", "gensale"),
}


def store_month_close(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly totals, indicators and growth over the previous calendar month per store.

    Unlike the cards, this includes all sales, even on days without a target.
    """
    total_columns = ["amount", "billnumber", "quantity"]
    measures = [*total_columns, "gensale", "offersale", "otcsale", "newcustsale"]
    monthly_totals = (
        Inputs(spark, source)
        .sales(measures)
        .groupBy("store", month_start("billdate").alias("month_start"))
        .agg(
            count_distinct_days_in_month("billdate").alias("trading_days"),
            *sums(measures),
        )
    )
    month_number = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy("store").orderBy(month_number).rangeBetween(-1, -1)
    )
    share_columns = ["genericcontri", "offercontri", "otccontri", "newcustcontri"]
    monthly_metrics = monthly_totals.select(
        "store",
        "month_start",
        "trading_days",
        *total_columns,
        *unrounded_indicators("aov", "asp", *share_columns),
        F.max("amount").over(prev_month_window).alias("previous_amount"),
    )
    change = col("amount") - col("previous_amount")
    return monthly_metrics.withColumn(
        "growth", percent_of_positive(change, "previous_amount")
    )


def month_end_run_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each store's month-end sales and the daily sales needed to reach its target.

    The projection extrapolates from target achievement to date rather than from elapsed days,
    so it accounts for the remaining weekends and closed days.
    """
    periods = settings.periods
    inputs = Inputs(spark, source, periods.this_month)
    is_mtd = periods.mtd.holds("billdate")
    targets = (
        inputs.day_targets()
        .groupBy("store")
        .agg(
            F.sum("target").alias("month_target"),
            sum_if(is_mtd, "target").alias("target_to_date"),
            count_if(~is_mtd & (col("target") > 0)).alias("days_left"),
        )
    )
    sales = (
        inputs.during(periods.mtd)
        .sales(["amount"])
        .groupBy("store")
        .agg(F.sum("amount").alias("amount_to_date"))
    )
    amount, target, mtd_target = map(
        col, ("amount_to_date", "month_target", "target_to_date")
    )
    remaining_target = greatest(target - amount, lit(0))
    return (
        targets.join(sales, "store", "left")
        .fillna(0, ["amount_to_date"])
        .select(
            "store",
            target,
            mtd_target,
            amount,
            "days_left",
            try_divide(remaining_target, "days_left").alias("needed_per_day"),
            when(mtd_target > 0, amount.cast("double") * target / mtd_target).alias(
                "projected_amount"
            ),
        )
    )


def category_target_achievement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare offer, OTC and generic sales with their targets, per store and month."""
    targets, actuals = zip(*CATEGORIES.values())
    monthly_totals = (
        Inputs(spark, source)
        .counted_days(actuals)
        .groupBy("store", month_start("billdate").alias("month_start"))
        .agg(*sums([*targets, *actuals]))
    )
    categories = [
        struct(
            lit(category).alias("category"),
            col(target).cast("bigint").alias("target"),
            col(actual).alias("amount"),
        )
        for category, (target, actual) in CATEGORIES.items()
    ]
    return monthly_totals.select(
        "store", "month_start", inline(array(*categories))
    ).withColumns(
        {
            "shortfall": col("target") - col("amount"),
            "achievement": percent_of_positive("amount", "target"),
        }
    )


def sales_change_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each store's MTD vs. LMTD sales change into bill count, basket size and price.

    The three effects sum to the change. Only stores with bills and units in both periods appear.
    """
    measures = ["amount", "billnumber", "quantity"]
    sales = Inputs.for_report(spark, source, settings).sales(measures)
    flagged_sales = with_period_flags(sales, settings.periods)
    totals = flagged_sales.groupBy("store").agg(*period_sums(measures, TO_DATE_PERIODS))
    # Use decimals: products of two sums overflow bigint, and subtracting doubles loses precision.
    amount, bills, units, prev_amount, prev_bills, prev_units = (
        col(name).cast("decimal(19, 0)")
        for name in period_columns(measures, TO_DATE_PERIODS)
    )
    prev_price = _to_double(prev_amount) / _to_double(prev_units)
    extra_units = _to_double(units * prev_bills - prev_units * bills) / _to_double(
        prev_bills
    )
    return totals.filter(least(bills, units, prev_bills, prev_units) > 0).select(
        "store",
        "amount_mtd",
        "amount_lmtd",
        (
            _to_double(bills - prev_bills)
            * _to_double(prev_amount)
            / _to_double(prev_bills)
        ).alias("bills_effect"),
        (extra_units * prev_price).alias("basket_effect"),
        (
            _to_double(amount * prev_units - prev_amount * units)
            / _to_double(prev_units)
        ).alias("price_effect"),
    )


def _to_double(column: Column) -> Column:
    return column.cast("double")
