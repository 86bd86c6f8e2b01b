"""Like-for-like sales growth for the chain, excluding store openings and closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from tillcards.functions.numbers import percent_of_positive, sum_if, sums
from tillcards.operators.sales import STORE_DAY_KEYS
from tillcards.plans.inputs import Inputs
from tillcards.sources.warehouse import Source


def like_for_like_growth(
    spark: SparkSession, source: Source, weeks: int = 4
) -> DataFrame:
    """Compute daily total and comparable-store growth against the same weekday `weeks` earlier.

    A store is comparable if it has sales rows on both days. Each store-day is emitted twice, for
    its own date and as the baseline for the later date, so sales are scanned once with no self-join.
    """
    stacked_sales = (
        Inputs(spark, source)
        .store_days(["amount"])
        .selectExpr(
            "store",
            f"stack(2, billdate, amount, NULL, billdate + {7 * weeks}, NULL, amount)"
            " AS (billdate, now, base)",
        )
    )
    is_comparable = isnotnull("now") & isnotnull("base")
    daily_totals = (
        stacked_sales.groupBy(*STORE_DAY_KEYS)
        .agg(*sums(["now", "base"]))
        .groupBy("billdate")
        .agg(
            count_if(is_comparable).alias("comparable_stores"),
            count_if(isnull("base")).alias("added_stores"),
            count_if(isnull("now")).alias("lost_stores"),
            F.sum("now").alias("amount"),
            F.sum("base").alias("base_amount"),
            sum_if(is_comparable, "now").alias("comparable_amount"),
            sum_if(is_comparable, "base").alias("comparable_base"),
        )
    )
    growth_specs = {
        "growth": ("amount", "base_amount"),
        "comparable_growth": ("comparable_amount", "comparable_base"),
    }
    return daily_totals.dropna(subset=["amount", "base_amount"]).withColumns(
        {
            name: percent_of_positive(col(amount) - col(base), base)
            for name, (amount, base) in growth_specs.items()
        }
    )
