"""Emits an alert when a store reaches its daily sales target."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from tillcards.operators.ordering import (
    estimate_max_group_size,
    assign_range_blocks,
    with_running_sums,
)
from tillcards.operators.sales import STORE_DAY_KEYS, clean_sales
from tillcards.plans.inputs import Inputs
from tillcards.session import cached, resolve_output_dir
from tillcards.sinks.keyed_table import KeyedTable
from tillcards.sinks.tables import (
    collect_distinct_dates,
    filter_by_dates,
    replace_table,
)
from tillcards.sources.warehouse import Source
from tillcards.streaming.base import StreamJob


class TargetAlerts(StreamJob):
    """Emits one alert per store-day, at the first load where cumulative sales reach the target.

    Rows must arrive in `loaded_at` order, with equal timestamps delivered together. `targets_df`
    contains one target per store-day and is read for every batch.
    """

    name = "target_alerts"
    inputs = {
        "sales_details": ("billdate", "alternatestorecode", "loaded_at", "amount")
    }
    ordered = True
    # Skew threshold: above this many rows for one store-day, sum in blocks, not a plain window.
    window_limit = 50_000

    def __init__(self, spark: SparkSession, output: str, targets_df: DataFrame) -> None:
        super().__init__(spark, output)
        key_ddl = "billdate date, store bigint"
        totals_ddl = f"{key_ddl}, amount bigint, alerted boolean"
        alerts_ddl = f"{key_ddl}, target bigint, reached_at timestamp_ntz, amount_at_alert bigint"
        self.standings = KeyedTable(
            spark, f"{self.folder}/totals", totals_ddl, STORE_DAY_KEYS, "billdate"
        )
        self.alerts = KeyedTable(
            spark, f"{self.folder}/alerts", alerts_ddl, STORE_DAY_KEYS, "billdate"
        )
        self.targets = targets_df.filter("target > 0")

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return clean_sales(streams["sales_details"], ["amount"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write alerts first. If the job fails between the writes, the retry recomputes the batch
        # from the same totals, and the alerts table skips it as already committed.
        with cached(self._progress(batch_df)) as progress_df:
            target_reached = col("reached_at").isNotNull()
            self.alerts.upsert(batch_id, progress_df.filter(target_reached))
            self.standings.upsert(
                batch_id, progress_df.withColumn("alerted", target_reached)
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _progress(self, batch_df: DataFrame) -> DataFrame:
        """Compute each unalerted store-day's new total and when, if ever, it reached the target."""
        dates = collect_distinct_dates(batch_df, "billdate")
        pending_df = (
            filter_by_dates(self.targets, "billdate", dates)
            .join(self.standings.read(dates), STORE_DAY_KEYS, "left")
            .filter("alerted IS NOT TRUE")
            .selectExpr(
                *STORE_DAY_KEYS, "target", "coalesce(amount, 0) AS before_batch"
            )
        )
        running_total = col("before_batch") + col("in_batch")
        reached_at = when(running_total >= col("target"), col("loaded_at"))
        return (
            self._running_amounts(batch_df, pending_df)
            .groupBy(*STORE_DAY_KEYS, "target")
            .agg(
                max_by(running_total, "loaded_at").alias("amount"),
                F.min(reached_at).alias("reached_at"),
                min_by(running_total, reached_at).alias("amount_at_alert"),
            )
        )

    def _running_amounts(
        self, batch_df: DataFrame, store_days_df: DataFrame
    ) -> DataFrame:
        """Return the given store-days' loads, with the batch's running total in `in_batch`."""
        if estimate_max_group_size(batch_df, STORE_DAY_KEYS) <= self.window_limit:
            window = Window.partitionBy(*STORE_DAY_KEYS).orderBy("loaded_at")
            return batch_df.withColumn("in_batch", F.sum("amount").over(window)).join(
                store_days_df, STORE_DAY_KEYS
            )
        loads_df = batch_df.groupBy(*STORE_DAY_KEYS, "loaded_at").agg(
            F.sum("amount").alias("amount")
        )
        blocks_df = assign_range_blocks(loads_df, [*STORE_DAY_KEYS, "loaded_at"])
        block_keys = [*STORE_DAY_KEYS, "block"]
        running_df = with_running_sums(
            blocks_df, STORE_DAY_KEYS, ["loaded_at"], {"in_batch": "amount"}
        )
        return running_df.join(
            blocks_df.select(block_keys).distinct().join(store_days_df, STORE_DAY_KEYS),
            block_keys,
        )


def stream_target_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return one alert per store-day whose cumulative sales reach the target.

    Later refunds do not retract an alert.
    """
    output = resolve_output_dir(spark, output)
    targets_df = replace_table(
        Inputs(spark, source).day_targets(), output, "alert_targets"
    )
    return TargetAlerts(spark, output, targets_df).run(source, inbox)
