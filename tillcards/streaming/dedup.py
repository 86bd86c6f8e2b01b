"""Deduplicates the sales stream into a Parquet table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit, xxhash64

from tillcards.functions.dates import month_start
from tillcards.session import resolve_output_dir
from tillcards.sinks.filesystem import exists
from tillcards.sinks.tables import (
    MONTH_COLUMN,
    collect_distinct_dates,
    empty_table,
    filter_by_dates,
)
from tillcards.sources.schemas import SCHEMAS, schema_ddl
from tillcards.sources.warehouse import Source
from tillcards.streaming.base import StreamJob

# Rows that match on all these columns are duplicates of the same till session.
DEDUP_KEYS = tuple(name for name in SCHEMAS["sales_details"] if name != "loaded_at")


class SalesDedup(StreamJob):
    """Appends unique till sessions to a plain Parquet table partitioned by `billdate` month.

    Duplicates can arrive months late, so a state store would grow without bound. Instead, each
    batch is deduplicated against the table's existing rows for the same dates. This also makes
    writes idempotent when a batch is replayed.
    """

    name = "sales_dedup"
    inputs = {"sales_details": DEDUP_KEYS}

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["sales_details"].select(*DEDUP_KEYS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("seen", lit(False))
        if exists(self.spark, self._path):
            rows = rows.union(
                self._likely_originals(batch).withColumn("seen", lit(True))
            )
        new_rows = (
            rows.groupBy(*DEDUP_KEYS)
            .agg(bool_or("seen").alias("seen"))
            .filter("NOT seen")
        )
        output_rows = new_rows.select(
            *DEDUP_KEYS, month_start("billdate").alias(MONTH_COLUMN)
        )
        output_rows.write.parquet(self._path, mode="append", partitionBy=MONTH_COLUMN)

    def result(self) -> DataFrame:
        return self._stored().select(*DEDUP_KEYS)

    @property
    def _path(self) -> str:
        return f"{self.folder}/sessions"

    def _stored(self) -> DataFrame:
        schema = f"{schema_ddl('sales_details', DEDUP_KEYS)}, {MONTH_COLUMN} date"
        if not exists(self.spark, self._path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._path)

    def _likely_originals(self, batch: DataFrame) -> DataFrame:
        """Return stored rows whose hash occurs in the batch, as candidates for exact comparison."""
        row_hash = xxhash64(*DEDUP_KEYS).alias("digest")
        same_day_rows = filter_by_dates(
            self._stored(), "billdate", collect_distinct_dates(batch, "billdate")
        )
        existing_rows = same_day_rows.select(*DEDUP_KEYS, row_hash)
        return existing_rows.join(
            batch.select(row_hash).distinct(), "digest", "left_semi"
        ).drop("digest")


def stream_sales_dedup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate the sales stream to one row per till session, with no limit on lateness."""
    return SalesDedup(spark, resolve_output_dir(spark, output)).run(source, inbox)
