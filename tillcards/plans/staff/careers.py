"""Employee sales rankings, store assignment history and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    first,
    grouping,
    lag,
    min_by,
    months_between,
)

from tillcards.functions.codes import integer_code
from tillcards.functions.dates import month_start, week_start
from tillcards.functions.numbers import percent_of_positive, sums
from tillcards.operators.picking import first_per_key, top_n_per_key
from tillcards.operators.sales import filter_employee_sales
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source

STORE_MONTH_KEYS = ["store", "month_start"]


def top_employees_per_store(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 3,
) -> DataFrame:
    """Return the top `count` employees by sales per store-month, with their share of store sales.

    Shared logins count towards the store total but are excluded from the ranking.
    """
    inputs = Inputs(spark, source)
    measures = ["amount", "billnumber"]
    sales = inputs.sales(measures).withColumn("month_start", month_start("billdate"))
    login_totals = sales.groupBy(*STORE_MONTH_KEYS, "empcode").agg(*sums(measures))
    employee_keys = [*STORE_MONTH_KEYS, "empcode"]
    totals = (
        login_totals.withColumn("empcode", integer_code("empcode"))
        .groupingSets([STORE_MONTH_KEYS, employee_keys], *employee_keys)
        .agg(*sums(measures), grouping("empcode").alias("whole_store"))
        .filter("whole_store = 1 OR empcode IS NOT NULL")
    )
    # Rank the store subtotal first so that employee rows can read it with first() over the window.
    sort_cols = [desc("whole_store"), desc("amount"), "empcode"]
    store_amount = first("amount").over(
        Window.partitionBy(*STORE_MONTH_KEYS).orderBy("place")
    )
    store_share = percent_of_positive("amount", "store_amount").alias("store_share")
    return (
        top_n_per_key(totals, STORE_MONTH_KEYS, sort_cols, count + 1)
        .withColumn("store_amount", store_amount)
        .filter("whole_store = 0")
        .withColumn("place", col("place") - 1)
        .join(inputs.roster(settings), "empcode", "left")
        .select(
            *STORE_MONTH_KEYS, "place", "empcode", "empname", *measures, store_share
        )
    )


def employee_store_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each employee's store assignment periods (spells), which no master table records.

    An employee's primary store for a week is the one with the most till sessions, so occasional
    shifts at another store do not count as a transfer. Inactive weeks do not end a spell.
    """
    weekly_sessions = (
        filter_employee_sales(Inputs(spark, source).sales([]))
        .groupBy("empcode", week_start("billdate").alias("week"), "store")
        .agg(F.count("*").alias("sessions"))
    )
    primary_stores = first_per_key(
        weekly_sessions, ["empcode", "week"], [-col("sessions"), "store"]
    )
    employee_window = Window.partitionBy("empcode").orderBy("week")
    store_changed = ~col("store").eqNullSafe(col("store_before"))
    return (
        primary_stores.withColumn("store_before", lag("store").over(employee_window))
        .withColumn(
            "spell_no", count_if(store_changed).over(employee_window).cast("int")
        )
        .groupBy("empcode", "spell_no", "store")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").alias("weeks_worked"),
            min_by("store_before", "week").alias("previous_store"),
        )
    )


def staff_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly retention and sales per active employee for each staff cohort.

    An employee's cohort is the month of their first sale. Rows dated after the report month are
    excluded.
    """
    sales = Inputs(spark, source, Span(end=settings.periods.this_month.end)).sales(
        ["amount"]
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        filter_employee_sales(sales)
        .groupBy("empcode", month_start("billdate").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("empcode")))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_staff"), F.sum("amount").alias("amount"))
    )
    # Every member is active in the first month, so the maximum count is the cohort size.
    active_staff = col("active_staff")
    cohort_size = F.max(active_staff).over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_staff,
        (active_staff / cohort_size).alias("retention"),
        (col("amount") / active_staff).alias("amount_per_employee"),
    )
