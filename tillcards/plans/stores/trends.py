"""Time series analysis of daily store sales.

Sales are aggregated per store-day before any window function, so a window holds one row per
calendar day regardless of the store's transaction volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lead,
    median,
    try_divide,
    unix_date,
    weekday,
)

from tillcards.operators.sales import STORE_DAY_KEYS
from tillcards.plans.inputs import Inputs
from tillcards.sources.warehouse import Source


def store_rolling_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling sales over the 7 and 28 calendar days ending on each store-day."""
    store_window = Window.partitionBy("store").orderBy("day_number")
    window_7d = store_window.rangeBetween(-6, 0)
    window_28d = store_window.rangeBetween(-27, 0)
    amount_28d = F.sum("amount").over(window_28d)
    daily_sales = Inputs(spark, source).store_days(["amount", "billnumber"])
    return daily_sales.withColumn("day_number", unix_date("billdate")).select(
        *STORE_DAY_KEYS,
        "amount",
        F.sum("amount").over(window_7d).alias("amount_7d"),
        amount_28d.alias("amount_28d"),
        count("*").over(window_28d).alias("trading_days_28d"),
        try_divide(amount_28d, F.sum("billnumber").over(window_28d)).alias("aov_28d"),
        F.max("amount")
        .over(store_window.rangeBetween(-7, -7))
        .alias("amount_week_ago"),
    )


def target_miss_streaks(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` days on which a store missed its target.

    Only days with sales and a positive target are evaluated; other days do not break a streak.
    """
    inputs = Inputs(spark, source)
    eligible_days = inputs.store_days(["amount"]).join(
        inputs.day_targets().filter("target > 0"), STORE_DAY_KEYS
    )
    store_window = Window.partitionBy("store").orderBy("billdate")
    missed_target = col("amount") < col("target")
    # Gaps and islands: all misses in a streak share the same running count of met targets.
    days_with_streak_id = eligible_days.withColumns(
        {
            "run": count_if(~missed_target).over(store_window),
            "latest": lead("billdate").over(store_window).isNull(),
        }
    )
    streaks = (
        days_with_streak_id.filter(missed_target)
        .groupBy("store", "run")
        .agg(
            F.min("billdate").alias("start_date"),
            F.max("billdate").alias("end_date"),
            count("*").alias("miss_days"),
            F.sum(col("target") - col("amount")).alias("shortfall"),
            bool_or("latest").alias("ongoing"),
        )
    )
    return streaks.filter(col("miss_days") >= min_days).drop("run")


def store_sales_outliers(
    spark: SparkSession, source: Source, min_days: int = 8, mad_threshold: float = 5.0
) -> DataFrame:
    """Find store-days whose sales are outliers for that store and weekday.

    Uses the median and the median absolute deviation (MAD), both of which are robust to outliers.
    Each store and weekday needs at least `min_days` observations to be evaluated.
    """
    daily_sales = (
        Inputs(spark, source)
        .store_days(["amount"])
        .withColumn("weekday", weekday("billdate"))
    )
    weekday_window = Window.partitionBy("store", "weekday")
    deviation = col("amount") - col("usual_amount")
    mad = col("spread")
    return (
        daily_sales.withColumns(
            {
                "usual_amount": median("amount").over(weekday_window),
                "days": count("*").over(weekday_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("spread", median(F.abs(deviation)).over(weekday_window))
        .filter((mad > 0) & (F.abs(deviation) > mad * mad_threshold))
        .select(
            *STORE_DAY_KEYS,
            "amount",
            "usual_amount",
            mad,
            (deviation / mad).alias("score"),
        )
    )


def offer_response_fit(
    spark: SparkSession, source: Source, min_days: int = 28
) -> DataFrame:
    """Estimate each store's extra daily bills per percentage point of units sold on offer.

    Fits a least-squares regression per store. Both variables are centred on their weekday means,
    so that busy weekends with many offers do not confound the estimate.
    """
    observations = (
        Inputs(spark, source)
        .store_days(["quantity", "offerqty", "billnumber"])
        .filter("quantity > 0")
        .select(
            "store",
            weekday("billdate").alias("weekday"),
            (col("offerqty") * 100.0 / col("quantity")).alias("x"),
            col("billnumber").alias("y"),
        )
    )
    weekday_window = Window.partitionBy("store", "weekday")
    x, y = col("x"), col("y")
    # Repartition by store so that the window and the aggregation share one shuffle.
    moments = (
        observations.repartition("store")
        .withColumns(
            {"x": x - avg(x).over(weekday_window), "y": y - avg(y).over(weekday_window)}
        )
        .groupBy("store")
        .agg(
            count("*").alias("days_used"),
            F.sum(x * x).alias("sxx"),
            F.sum(x * y).alias("sxy"),
            F.sum(y * y).alias("syy"),
        )
    )
    return moments.filter(col("days_used") >= min_days).selectExpr(
        "store",
        "days_used",
        "if(sxx >= 1e-9, sxy / sxx, NULL) AS slope",
        "if(sxx >= 1e-9 AND syy >= 1e-9, sxy * sxy / (sxx * syy), NULL) AS r_squared",
    )
