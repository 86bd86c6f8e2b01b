"""Monitors feed arrivals and gaps in store uploads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from tillcards.functions.dates import (
    timestamp_ntz_literal,
    parse_date,
    seconds_between,
    time_bucket,
)
from tillcards.operators.sales import STORE_DAY_KEYS, filter_valid_store_days
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.keyed_table import KeyedTable, add
from tillcards.sources.warehouse import Source
from tillcards.streaming.base import StreamJob


class FeedArrivals(StreamJob):
    """Tracks row counts and load times per store-day for the sales and product feeds.

    The feeds are unioned and aggregated rather than joined, so neither has to wait for the other.
    """

    name = "feed_arrivals"
    columns = ("billdate", "alternatestorecode", "loaded_at")
    inputs = {"sales_details": columns, "offer_otc_sale": columns}

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "billdate date, store bigint, sales_rows bigint, product_rows bigint,"
            " sales_from timestamp_ntz, products_from timestamp_ntz, last_loaded_at timestamp_ntz"
        )
        self.table = KeyedTable(
            spark, f"{self.folder}/arrivals", schema, STORE_DAY_KEYS, "billdate"
        )

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        sales = streams["sales_details"].select(
            *self.columns, lit(True).alias("is_sale")
        )
        products = streams["offer_otc_sale"].select(*self.columns, lit(False))
        return filter_valid_store_days(
            sales.union(products.withColumn("billdate", parse_date("billdate")))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_sale = col("is_sale")
        loaded_at = col("loaded_at")
        arrivals = batch.groupBy(*STORE_DAY_KEYS).agg(
            count_if(is_sale).alias("sales_rows"),
            count_if(~is_sale).alias("product_rows"),
            F.min(when(is_sale, loaded_at)).alias("sales_from"),
            F.min(when(~is_sale, loaded_at)).alias("products_from"),
            F.max(loaded_at).alias("last_loaded_at"),
        )
        merge_functions = {
            "sales_rows": add,
            "product_rows": add,
            "sales_from": least,
            "products_from": least,
            "last_loaded_at": greatest,
        }
        self.table.merge(batch_id, arrivals, merge_functions)

    def result(self) -> DataFrame:
        status = (
            when(col("product_rows") == 0, "sales_only")
            .when(col("sales_rows") == 0, "products_only")
            .otherwise("both")
        )
        return self.table.read().select(
            *STORE_DAY_KEYS,
            "sales_rows",
            "product_rows",
            status.alias("status"),
            when(status == "both", greatest("sales_from", "products_from")).alias(
                "ready_at"
            ),
            "last_loaded_at",
        )


class StoreSilences(StreamJob):
    """Detects gaps longer than `gap_threshold` in each store's uploads, up to `end`.

    The table is partitioned by gap end date. It holds every gap over the threshold, plus the
    open-ended gaps after a store's latest load (null `resumed_at`) and before its first (null
    `silent_from`). A load splits the gap that contains it, so loads may arrive out of order.
    """

    name = "store_silences"
    inputs = {"sales_details": ("alternatestorecode", "loaded_at")}
    keys = ("store", "resumed_at")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        end: datetime,
        gap_threshold: timedelta = timedelta(hours=48),
    ) -> None:
        super().__init__(spark, output)
        schema = "store bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz, ends_on date"
        self.table = KeyedTable(
            spark, f"{self.folder}/silences", schema, self.keys, "ends_on"
        )
        self.end = end
        self.patience = gap_threshold

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        loads = streams["sales_details"].selectExpr(
            "alternatestorecode AS store", "loaded_at"
        )
        return loads.filter(
            col("store").isNotNull()
            & (col("loaded_at") < timestamp_ntz_literal(self.end))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        (min_load_date,) = batch.agg(
            F.min("loaded_at").cast("date").cast("string")
        ).first()
        # Treat open-ended gaps as exceeding the threshold.
        exceeds_threshold = coalesce(self._too_long(col("resumed_at")), lit(True))
        gaps = self.table.read_since(min_load_date or str(date.max)).filter(
            exceeds_threshold
        )
        # Buckets are shorter than the threshold, so only the first and last load of each matter.
        # Aggregating by bucket keeps high-volume stores from skewing the window partitions.
        bucket = time_bucket("loaded_at", self.patience.total_seconds() / 2)
        gap_window = Window.partitionBy(*self.keys).orderBy("first_load")
        bucketed_loads = (
            batch.join(gaps, "store", "left")
            .filter("(loaded_at <= silent_from OR loaded_at >= resumed_at) IS NOT TRUE")
            .groupBy("store", "silent_from", "resumed_at", bucket)
            .agg(
                F.min("loaded_at").alias("first_load"),
                F.max("loaded_at").alias("last_load"),
            )
            .withColumn(
                "earlier_load",
                coalesce(lag("last_load").over(gap_window), "silent_from"),
            )
            .withColumn("is_last", lead("first_load").over(gap_window).isNull())
        )
        # The last segment of a split gap has the original key. Keep it even if it is below the
        # threshold, so the upsert overwrites the original row.
        split_gaps = bucketed_loads.selectExpr(
            "store",
            "stack(2, earlier_load, first_load, NULL, last_load, resumed_at, is_last)"
            " AS (silent_from, resumed_at, kept)",
        )
        ends_on = coalesce(col("resumed_at").cast("date"), lit(date.max))
        updates = split_gaps.filter(coalesce("kept", exceeds_threshold))
        self.table.upsert(batch_id, updates.withColumn("ends_on", ends_on))

    def result(self) -> DataFrame:
        gap_end = coalesce("resumed_at", timestamp_ntz_literal(self.end))
        long_gaps = self.table.read().filter(self._too_long(gap_end)).drop("ends_on")
        return long_gaps.withColumn(
            "silent_seconds", seconds_between("silent_from", gap_end)
        )

    def _too_long(self, gap_end: Column) -> Column:
        return gap_end - col("silent_from") > lit(self.patience)


def stream_feed_arrivals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track whether and when the sales and product feeds have arrived for each store-day."""
    return FeedArrivals(spark, resolve_output_dir(spark, output)).run(source, inbox)


def stream_store_silences(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    inbox: str | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Detect gaps of more than 48 hours in a store's uploads, to help identify missing cards.

    Monitoring stops at `end`, which defaults to the end of the report month.
    """
    end = end or datetime.combine(settings.periods.next_month.start, time())
    return StoreSilences(spark, resolve_output_dir(spark, output), end).run(
        source, inbox
    )
