"""Audits for the impact of duplicate and missing targets on the store report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillcards.functions.dates import month_start
from tillcards.functions.numbers import sum_if
from tillcards.operators.sales import STORE_DAY_KEYS, in_employee_report
from tillcards.operators.targets import TARGET_DAY_KEYS, summarize_target_entries
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def target_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find store-days with multiple target rows and the sales that the store report overcounts."""
    inputs = Inputs(spark, source)
    conflicts = summarize_target_entries(inputs.target_feeds()).filter(
        "times_counted > 1"
    )
    sales = inputs.store_days(["amount"]).withColumnRenamed("billdate", "target_date")
    return conflicts.join(sales, TARGET_DAY_KEYS, "left").selectExpr(
        *TARGET_DAY_KEYS,
        "company_rows",
        "category_rows",
        "franchise_rows",
        "times_counted",
        "min_target",
        "max_target",
        "coalesce(amount, 0) * (times_counted - 1) AS overcounted_amount",
    )


def target_coverage_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the unmatched sales and targets that the report drops, by store and month.

    Only months with at least one unmatched day are returned. Targets after the report month are
    excluded because they are not gaps yet.
    """
    inputs = Inputs(spark, source, Span(end=settings.periods.this_month.end))
    daily_totals = inputs.store_days(["amount"]).join(
        inputs.day_targets(), STORE_DAY_KEYS, "full"
    )
    no_target = col("target").isNull()
    no_sales = col("amount").isNull()
    monthly_coverage = daily_totals.groupBy(
        "store", month_start("billdate").alias("month_start")
    ).agg(
        count_if(~no_target & ~no_sales).alias("matched_days"),
        count_if(no_target).alias("days_without_target"),
        sum_if(no_target, "amount").alias("dropped_amount"),
        count_if(no_sales).alias("days_without_sales"),
        sum_if(no_sales, "target").alias("dropped_target"),
    )
    return monthly_coverage.filter("days_without_target + days_without_sales > 0")


def store_employee_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each store's monthly sales between the store and employee reports.

    The store report excludes days without a target and overcounts days with several. The employee
    report excludes sales that it cannot attribute. Every row therefore satisfies
    `store_side - employee_side = overcounted - untargeted + unattributed`.
    """
    inputs = Inputs(spark, source)
    daily_totals = (
        inputs.sales(["amount"])
        .groupBy(col("billdate").alias("target_date"), "store")
        .agg(
            F.sum("amount").alias("amount"),
            sum_if(in_employee_report(settings.store_cutoff), "amount").alias(
                "attributed"
            ),
        )
        .join(summarize_target_entries(inputs.target_feeds()), TARGET_DAY_KEYS, "left")
    )
    amount = col("amount")
    times_counted = coalesce("times_counted", lit(0))
    return daily_totals.groupBy(
        "store", month_start("target_date").alias("month_start")
    ).agg(
        F.sum(amount).alias("amount"),
        F.sum(amount * times_counted).alias("store_side"),
        F.sum("attributed").alias("employee_side"),
        sum_if(times_counted == 0, amount).alias("untargeted"),
        sum_if(times_counted > 1, amount * (times_counted - 1)).alias("overcounted"),
        F.sum(amount - col("attributed")).alias("unattributed"),
    )
