"""Forecast daily sales as each store's recent level times its day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tillcards.periods import Span

# Cap daily sales at this multiple of the store's median so bulk orders do not skew the forecast.
PEAK_LIMIT = 3.0
# Smooth each weekday factor with a prior of this many average days to stabilize short histories.
PRIOR_DAYS = 1.0
# Half-life of the exponential decay that weights each day in the store's level.
HALF_LIFE_DAYS = 42.0


def forecast_sales(history: DataFrame, horizon: Span) -> DataFrame:
    """Return `store, forecast_date, forecast, baseline` for each store and date in the horizon.

    `forecast` is the expected amount if the store is open, and `baseline` is its unweighted mean.

    Args:
        history: One `amount` per `billdate` and `store`, so rows per store are bounded by the
            number of dates.
    """
    store_window = Window.partitionBy("store")
    amount = col("amount")
    weight = col("weight")
    clipped = col("tamed")
    upper_bound = median(when(amount > 0, amount)).over(store_window) * PEAK_LIMIT
    age_days = datediff(F.max("billdate").over(store_window), "billdate")
    daily_sales = history.withColumns(
        {
            "tamed": greatest(least(amount, upper_bound), lit(0.0)),
            "weight": F.pow(0.5, age_days / HALF_LIFE_DAYS),
        }
    )
    weekday_totals = daily_sales.groupBy(
        "store", weekday("billdate").alias("weekday")
    ).agg(
        count("*").alias("days"),
        F.sum(amount).alias("amount"),
        F.sum(clipped).alias("tamed"),
        F.sum(weight).alias("weight"),
        F.sum(weight * clipped).alias("weighted"),
    )
    daily_mean = F.sum(clipped).over(store_window) / F.sum("days").over(store_window)
    factor = (try_divide(clipped, daily_mean) + PRIOR_DAYS) / (col("days") + PRIOR_DAYS)
    store_params = (
        weekday_totals.withColumn("factor", coalesce(factor, lit(1.0)))
        .groupBy("store")
        .agg(
            (F.sum("weighted") / F.sum(weight * col("factor"))).alias("level"),
            map_from_entries(collect_list(struct("weekday", "factor"))).alias(
                "factors"
            ),
            (F.sum(amount) / F.sum("days")).alias("baseline"),
        )
    )
    dates = explode(sequence(lit(horizon.start), lit(horizon.end)))
    day_factor = coalesce(try_element_at("factors", weekday("forecast_date")), lit(1.0))
    forecast = F.round(col("level") * day_factor, 2).alias("forecast")
    # `sequence` counts backwards over an empty horizon, and the filter drops those dates.
    store_dates = store_params.withColumn("forecast_date", dates).filter(
        horizon.holds("forecast_date")
    )
    return store_dates.select("store", "forecast_date", forecast, "baseline")
