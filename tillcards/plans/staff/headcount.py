"""Approximate active staff and store counts for any period, using mergeable daily HLL sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
)

from tillcards.functions.dates import month_start
from tillcards.plans.inputs import Inputs
from tillcards.session import resolve_output_dir
from tillcards.sinks.tables import replace_table
from tillcards.sources.warehouse import Source

# 2**14 HyperLogLog registers: 16 KiB at most per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Build daily row counts and staff and store sketches from cleaned sales with an employee code."""
    return (
        sales.filter("empcode IS NOT NULL")
        .groupBy("billdate")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("empcode", SKETCH_BITS).alias("staff"),
            hll_sketch_agg("store", SKETCH_BITS).alias("stores"),
        )
    )


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_sketches` output into daily, monthly and overall estimates."""
    grain = (
        when(col("billdate").isNotNull(), "day")
        .when(col("month").isNotNull(), "month")
        .otherwise("all")
    )
    return (
        sketches.withColumn("month", month_start("billdate"))
        .rollup("month", "billdate")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_distinct_count("staff").alias("active_staff"),
            _estimate_distinct_count("stores").alias("active_stores"),
        )
        .select(
            grain.alias("grain"),
            coalesce("billdate", "month").alias("period_start"),
            "row_count",
            "active_staff",
            "active_stores",
        )
    )


def approx_active_staff(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct active employees and stores by day, by month and overall.

    The daily sketches are written to `<output>/daily_activity` so that other periods can be
    estimated later without rescanning the sales.
    """
    sketches = build_daily_sketches(Inputs(spark, source).sales([]))
    return estimate_headcounts(
        replace_table(sketches, resolve_output_dir(spark, output), "daily_activity")
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Return an aggregate expression estimating the distinct count of a group's merged sketches.

    The estimate of an unmerged sketch depends on insertion order. Merging the union with itself
    makes the estimate depend only on the set of values.
    """
    merged_sketch = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
