"""Iterative proportional fitting of a month's targets to store totals and daily totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    dayofmonth,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from tillcards.session import cached, materialize

MAX_DAYS_IN_MONTH = 31


def phase_targets(cells: DataFrame, num_iterations: int) -> DataFrame:
    """Add `phased_target` by scaling the seeds by date and then by store, `num_iterations` times.

    After any iteration, each value is its seed times a date factor and a store factor, and the
    store factor is derived from the date factors and that store's cells. The cells are therefore
    never rewritten. Each iteration is one scan returning at most 31 sums, and lineage does not grow.

    Args:
        cells: One `target` and one `seed`, both positive, per `store` and `target_date` within a
            single month.
    """
    cell = struct(
        (dayofmonth("target_date") - 1).alias("day"), "target_date", "target", "seed"
    )
    stores = materialize(
        cells.groupBy("store").agg(
            F.sum("target").alias("store_target"),
            sort_array(collect_list(cell)).alias("cells"),
        )
    )
    date_factors = _double_array_literal([1.0] * MAX_DAYS_IN_MONTH)
    store_factor = lit(1.0)
    date_factor_expr = F.sum("target") / F.sum(col("seed") * col("store_factor"))
    with cached(stores):
        for _ in range(num_iterations):
            factor_by_day = dict(
                _scale_cells(stores, store_factor)
                .groupBy("day")
                .agg(date_factor_expr)
                .collect()
            )
            date_factors = _double_array_literal(
                [factor_by_day.get(day, 1.0) for day in range(MAX_DAYS_IN_MONTH)]
            )
            store_factor = _store_factor(date_factors)
    phased_target = col("seed") * date_factors[col("day")] * col("store_factor")
    return _scale_cells(stores, store_factor).select(
        "store", "target_date", "target", phased_target.alias("phased_target")
    )


def _scale_cells(stores: DataFrame, store_factor: Column) -> DataFrame:
    scaled = stores.withColumn("store_factor", store_factor)
    return scaled.select("store", "store_factor", inline("cells"))


def _store_factor(date_factors: Column) -> Column:
    """Return the factor that makes a store's date-scaled cells sum to its target."""
    scaled_total = aggregate(
        "cells", lit(0.0), lambda acc, cell: acc + cell.seed * date_factors[cell.day]
    )
    return col("store_target") / scaled_total


def _double_array_literal(values: list[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")
