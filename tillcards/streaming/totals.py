"""Running sales totals for stores and employees."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions.numbers import percent_of_positive, sums
from tillcards.operators.period_totals import with_period_flags, period_sums
from tillcards.operators.sales import (
    STORE_DAY_KEYS,
    clean_sales,
    in_employee_report,
    store_days,
    with_employee_code,
)
from tillcards.plans.inputs import Inputs
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.keyed_table import KeyedTable, add
from tillcards.sources.warehouse import Source
from tillcards.streaming.base import StreamJob


class StoreDayAchievement(StreamJob):
    """Compares daily store sales with `targets`, which has one row per store-day.

    Only sales are stored. Targets are joined at read time, so corrections apply immediately.
    """

    name = "store_day_achievement"
    measures = ("amount", "billnumber")
    inputs = {"sales_details": ("billdate", "alternatestorecode", *measures)}

    def __init__(self, spark: SparkSession, output: str, targets: DataFrame) -> None:
        super().__init__(spark, output)
        schema = "billdate date, store bigint, amount bigint, billnumber bigint"
        self.table = KeyedTable(
            spark, f"{self.folder}/totals", schema, STORE_DAY_KEYS, "billdate"
        )
        self.targets = targets

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return clean_sales(streams["sales_details"], self.measures)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        totals = store_days(batch, self.measures)
        self.table.merge(batch_id, totals, dict.fromkeys(self.measures, add))

    def result(self) -> DataFrame:
        totals_with_targets = self.table.read().join(
            self.targets, STORE_DAY_KEYS, "left"
        )
        return totals_with_targets.withColumn(
            "achievement", percent_of_positive("amount", "target")
        )


class EmployeePeriods(StreamJob):
    """Computes each employee's totals for the three periods of a report date.

    The table stores daily totals, which are aggregated into periods at read time. One table and
    checkpoint therefore serve every report date, as long as the store cutoff stays the same.
    """

    name = "employee_periods"
    measures = ("amount", "billnumber", "quantity")
    inputs = {
        "sales_details": ("billdate", "alternatestorecode", "username", *measures)
    }
    keys = ("billdate", "empcode")

    def __init__(self, spark: SparkSession, output: str, settings: Settings) -> None:
        super().__init__(spark, output)
        totals_ddl = ", ".join(f"{name} bigint" for name in self.measures)
        schema = f"billdate date, empcode string, {totals_ddl}"
        self.table = KeyedTable(
            spark, f"{self.folder}/totals", schema, self.keys, "billdate"
        )
        self.settings = settings

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        sales = with_employee_code(clean_sales(streams["sales_details"], self.measures))
        return sales.filter(in_employee_report(self.settings.store_cutoff))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*self.keys).agg(*sums(self.measures))
        self.table.merge(batch_id, totals, dict.fromkeys(self.measures, add))

    def result(self) -> DataFrame:
        periods = self.settings.periods
        daily_totals = self.table.read(
            [str(day) for day in periods.lmtd.days() + periods.mtd.days()]
        )
        return (
            with_period_flags(daily_totals, periods)
            .groupBy("empcode")
            .agg(*period_sums(self.measures))
        )


def stream_store_day_achievement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each store's daily sales and target achievement as till sessions arrive."""
    targets = Inputs(spark, source).day_targets()
    return StoreDayAchievement(spark, resolve_output_dir(spark, output), targets).run(
        source, inbox
    )


def stream_employee_periods(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each employee's three period totals without rescanning two months of sales."""
    return EmployeePeriods(spark, resolve_output_dir(spark, output), settings).run(
        source, inbox
    )
