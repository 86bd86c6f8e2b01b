"""Benchmark employees against their peers, since employee cards have no target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillcards.functions.dates import month_start
from tillcards.functions.numbers import sums
from tillcards.operators.joins import join_summary
from tillcards.operators.sales import STORE_DAY_KEYS, filter_employee_sales
from tillcards.plans.inputs import Inputs
from tillcards.session import materialize_temp_table
from tillcards.sources.warehouse import Source

MIN_EXPECTED = 1e-6


def employee_peer_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each employee's monthly sales as a percentage of peer-based expected sales.

    Expected sales for a store-day are the employee's session count times their peers' mean sales
    per session. Store-days without peers and shared logins are excluded. `peer_index` is null
    unless expected sales are at least `MIN_EXPECTED`.
    """
    sales = filter_employee_sales(Inputs(spark, source).sales(["amount"]))
    agg_exprs = count("*").alias("sessions"), F.sum("amount").alias("amount")
    employee_days = materialize_temp_table(
        sales.groupBy(*STORE_DAY_KEYS, "empcode").agg(*agg_exprs)
    )
    team_totals = employee_days.groupBy(*STORE_DAY_KEYS).agg(
        F.sum("sessions").alias("team_sessions"), F.sum("amount").alias("team_amount")
    )
    daily_expected = expr(
        "sessions * ((team_amount - amount) / (team_sessions - sessions))"
    )
    monthly_totals = (
        join_summary(employee_days, team_totals, STORE_DAY_KEYS)
        .filter("team_sessions > sessions")
        .groupBy("empcode", month_start("billdate").alias("month_start"))
        .agg(
            count("*").alias("store_days"),
            *sums(["sessions", "amount"]),
            F.sum(daily_expected).alias("expected_amount"),
        )
    )
    expected_amount = col("expected_amount")
    peer_index = when(
        expected_amount >= MIN_EXPECTED, col("amount") * 100.0 / expected_amount
    )
    return monthly_totals.withColumn("peer_index", peer_index)
