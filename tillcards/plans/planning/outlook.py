"""Predictions for the rest of the current month, with actuals included for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, last_day, least, lit, when

from tillcards.functions.dates import month_start
from tillcards.functions.numbers import sum_if
from tillcards.models.forecast import forecast_sales
from tillcards.models.miss_risk import with_miss_risk
from tillcards.periods import DAY, Span
from tillcards.plans.inputs import Inputs
from tillcards.session import materialize
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def store_sales_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each store's daily sales for the rest of the month.

    Trains only on data up to the report date. `actual` is null until a day has sales.
    """
    horizon = Span(settings.report_date + DAY, settings.periods.this_month.end)
    inputs = Inputs(spark, source, Span(end=settings.report_date))
    history = inputs.store_days(["amount"])
    horizon_sales = inputs.during(horizon).store_days(["amount"])
    actuals = horizon_sales.withColumnsRenamed(
        {"billdate": "forecast_date", "amount": "actual"}
    )
    return forecast_sales(history, horizon).join(
        actuals, ["store", "forecast_date"], "left"
    )


def month_target_miss_risk(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each store's probability of missing its monthly target, as of the report date.

    Trains on earlier months, using progress by the same day of the month as features and the final
    outcome as the label. A store-month needs a target and at least one sale by that day.
    """
    this_month = settings.periods.this_month
    cutoff_day = settings.report_date.day
    inputs = Inputs(spark, source, Span(end=this_month.end))
    store_month = ["store", month_start("billdate").alias("month")]
    is_mtd = dayofmonth("billdate") <= cutoff_day
    targets = inputs.day_targets().groupBy(*store_month)
    sales = inputs.sales(["amount"]).groupBy(*store_month)
    monthly_targets = targets.agg(
        F.sum("target").alias("month_target"),
        sum_if(is_mtd, "target").alias("target_to_date"),
    )
    monthly_sales = sales.agg(
        F.sum("amount").alias("month_amount"),
        sum_if(is_mtd, "amount").alias("amount_to_date"),
        F.max(when(is_mtd, dayofmonth("billdate"))).alias("last_sale_day"),
    )
    days_in_month = dayofmonth(last_day("month"))
    days_elapsed = least(lit(cutoff_day), days_in_month)
    derived_columns = {
        "missed": col("month_amount") < col("month_target"),
        "elapsed": days_elapsed / days_in_month,
        "idle": (days_elapsed - col("last_sale_day")) / days_in_month,
    }
    is_eligible = "month_target > 0 AND last_sale_day IS NOT NULL"
    eligible = monthly_targets.join(monthly_sales, ["store", "month"]).filter(
        is_eligible
    )
    dataset = materialize(eligible.withColumns(derived_columns))
    is_current_month = col("month") == this_month.start
    return with_miss_risk(
        dataset.filter(~is_current_month), dataset.filter(is_current_month)
    ).select("store", "month_target", "amount_to_date", "missed", "risk")
