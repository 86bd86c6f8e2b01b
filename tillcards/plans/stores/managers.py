"""Target achievement by manager and across the chain, using the same rules as the store cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    try_divide,
    when,
)

from tillcards.functions.dates import month_start
from tillcards.functions.numbers import sums
from tillcards.operators.indicators import indicator, unrounded_indicators
from tillcards.operators.ordering import with_rank
from tillcards.operators.period_totals import (
    TO_DATE_PERIODS,
    with_period_flags,
    period_sums,
)
from tillcards.plans.inputs import Inputs
from tillcards.session import materialize
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source

MANAGER_INDICATORS = ("salesdelta", "achievement", "aov", "basketsize", "genericcontri")

# Maps each rank column to its partition expression and the period to rank by.
RANKING_SPECS = {
    "chain_rank": ("NULL", "mtd"),
    "manager_rank": ("asms", "mtd"),
    "chain_rank_lmtd": ("NULL", "lmtd"),
}


def manager_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate targets, sales and indicators per area manager and period.

    Stores without a known manager form one group, so the rows add up to the chain total.
    """
    inputs = Inputs.for_report(spark, source, settings)
    measures = ["amount", "billnumber", "quantity", "gensale"]
    sum_exprs = sums(["daytargetmultiplier", *measures])
    periods = [
        when(span.holds("billdate"), name)
        for name, span in settings.periods.by_name.items()
    ]
    store_totals = (
        inputs.counted_days(measures)
        .withColumn("period", explode(array(*periods)))
        .filter("period IS NOT NULL")
        .groupBy("store", "period")
        .agg(*sum_exprs)
    )
    return (
        store_totals.join(inputs.managers(), "store", "left")
        .groupBy("asms", "period")
        .agg(count("*").alias("stores"), *sum_exprs)
        .select(
            "asms",
            "period",
            "stores",
            col("daytargetmultiplier").alias("target"),
            "amount",
            "billnumber",
            "quantity",
            *unrounded_indicators(*MANAGER_INDICATORS),
        )
    )


def chain_month_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly sales and targets by ownership feed and manager, with subtotals and a total.

    `grain` distinguishes a subtotal row from the group of stores whose manager is unknown.
    """
    inputs = Inputs(spark, source)
    store_totals = (
        inputs.counted_days(["amount"], by_feed=True)
        .groupBy(month_start("billdate").alias("month_start"), "feed", "store")
        .agg(
            F.sum("daytargetmultiplier").alias("target"),
            F.sum("amount").alias("amount"),
        )
        .join(inputs.managers(), "store", "left")
    )
    grain = (
        when(grouping("asms") == 0, "manager")
        .when(grouping("feed") == 0, "feed")
        .when(grouping("month_start") == 0, "month")
        .otherwise("total")
    )
    rollup_totals = store_totals.rollup("month_start", "feed", "asms").agg(
        grain.alias("grain"),
        count_distinct("store").alias("stores"),
        *sums(["target", "amount"]),
    )
    achievement = try_divide(col("amount") * 100.0, "target").alias("achievement")
    return rollup_totals.select(
        "grain",
        "month_start",
        "feed",
        "asms",
        "stores",
        "target",
        "amount",
        achievement,
    )


def store_ranking(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank stores by month-to-date achievement, chain-wide and per manager.

    A store is ranked only in periods where it has a target, and ties share a rank. Last month's
    chain rank is included for comparison. All three rankings are computed in a single pass.
    """
    inputs = Inputs.for_report(spark, source, settings)
    achievements = {
        period: when(
            col(f"daytargetmultiplier_{period}") > 0, indicator("achievement", period)
        )
        for period in TO_DATE_PERIODS
    }
    stores = (
        with_period_flags(inputs.counted_days(["amount"]), settings.periods)
        .groupBy("store")
        .agg(*period_sums(["amount", "daytargetmultiplier"], TO_DATE_PERIODS))
        .withColumns(achievements)
        .select("store", *achievements)
        .join(inputs.managers(), "store", "left")
    )
    stack_rows = [
        f"'{name}', {partition}, {period}"
        for name, (partition, period) in RANKING_SPECS.items()
    ]
    scores = materialize(stores).selectExpr(
        "store",
        "asms",
        "mtd AS achievement_mtd",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (league, division, score)",
    )
    ranks = [
        F.max(when(col("league") == name, col("rank"))).alias(name)
        for name in RANKING_SPECS
    ]
    return (
        with_rank(scores.filter("score IS NOT NULL"), ["league", "division"], "score")
        .filter("achievement_mtd IS NOT NULL")
        .groupBy("store", "asms", "achievement_mtd")
        .agg(*ranks)
    )
