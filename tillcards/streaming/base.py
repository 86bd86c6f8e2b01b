"""Base classes for streaming jobs, with support for replaying warehouse history."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit
from pyspark.sql.streaming import StreamingQuery

from tillcards.functions.dates import time_bucket
from tillcards.functions.numbers import bigint_array_literal
from tillcards.session import cached
from tillcards.sinks.filesystem import (
    list_child_names,
    create_marker,
    exists,
    move,
    require_empty,
)
from tillcards.sinks.keyed_table import KeyedTable
from tillcards.sources.schemas import PHONE_COLUMNS, SCHEMAS, resolve_read_types
from tillcards.sources.warehouse import Source, Warehouse

# Number of equal-width buckets in the arrival histogram. Chunks are split on bucket boundaries.
ARRIVAL_SLOTS = 10_000


class StreamJob(ABC):
    """A streaming query and the output table it maintains.

    The table and the query's checkpoint are both stored in `<output>/<name>`. A restarted job
    resumes from that checkpoint, and batch writes are idempotent.
    """

    name: ClassVar[str]
    # The warehouse tables to stream, mapped to their required columns.
    inputs: ClassVar[Mapping[str, Sequence[str]]]
    # The input column that records when a row was ingested into the warehouse.
    arrival: ClassVar[str] = "loaded_at"
    output_mode: ClassVar[str] = "append"
    # Whether `store` needs rows in arrival order, with equal timestamps together. If so, batches
    # are split between timestamps by `rows_per_batch`; otherwise between files, by size in bytes.
    ordered: ClassVar[bool] = False
    rows_per_batch = 2_000_000_000
    bytes_per_batch = 64 << 30

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.folder = f"{output}/{self.name}"

    @abstractmethod
    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Transform the input streams into the stream whose micro-batches `store` receives."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def file_streams(self, inbox: str, **options: Any) -> dict[str, DataFrame]:
        """Create a stream per input from the Parquet files under `<inbox>/<table>`, recursively.

        `options` are passed to Spark's file source and replace the default byte limit per batch.
        """
        default_options = (
            {} if self.ordered else {"maxBytesPerTrigger": self.bytes_per_batch}
        )
        return {
            table: self.spark.readStream.schema(self._schema(table, f"{inbox}/{table}"))
            .options(recursiveFileLookup=True, **(options or default_options))
            .parquet(f"{inbox}/{table}")
            for table in self.inputs
        }

    def start(self, streams: Mapping[str, DataFrame], **trigger: Any) -> StreamingQuery:
        """Start the query on streams from any source. By default it stops once it has caught up."""
        return (
            self.transform(streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_in_order if self.ordered else self.store)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, inbox: str) -> None:
        """Process the files that have landed in the inbox since the last run, then stop."""
        self.start(self.file_streams(inbox)).awaitTermination()

    def replay(self, source: Source, target_chunks: int = 3) -> None:
        """Backfill the table by replaying the warehouse's history.

        A single pass splits the history, in arrival order, into `target_chunks` chunks, or more if
        they would exceed the batch size. Chunks are moved into the job's own inbox one at a time.
        The query stops after each chunk and resumes from its checkpoint for the next.
        """
        inbox = f"{require_empty(self.spark, self.folder)}/inbox"
        staging_dir = f"{self.folder}/waiting"
        warehouse = Warehouse(self.spark, source)
        history = {table: warehouse.table(table) for table in self.inputs}
        num_chunks, chunk_col = self._parts(list(history.values()), target_chunks)
        for table, df in history.items():
            chunked_df = df.select(*self.inputs[table], chunk_col.alias("delivery"))
            chunked_df.write.parquet(f"{staging_dir}/{table}", partitionBy="delivery")
            create_marker(self.spark, f"{inbox}/{table}/_replayed")
        for chunk_id in range(num_chunks):
            for table in history:
                if exists(
                    self.spark,
                    chunk_dir := f"{staging_dir}/{table}/delivery={chunk_id}",
                ):
                    move(self.spark, chunk_dir, f"{inbox}/{table}/delivery-{chunk_id}")
            self.catch_up(inbox)

    def run(self, source: Source, inbox: str | None = None) -> DataFrame:
        """Process new files in `inbox` if given, or replay the warehouse. Return the table."""
        if inbox:
            self.catch_up(inbox)
        else:
            self.replay(source)
        return self.result()

    def _schema(self, table: str, input_dir: str) -> str:
        """Return an input's schema as DDL, checking existing files for string phone columns."""
        types = {column: SCHEMAS[table][column] for column in self.inputs[table]}
        if not types.keys().isdisjoint(PHONE_COLUMNS):
            if any(
                name[0] not in "._" for name in list_child_names(self.spark, input_dir)
            ):
                existing_df = self.spark.read.parquet(
                    input_dir, recursiveFileLookup=True
                ).select(*types)
                types = resolve_read_types(table, dict(existing_df.dtypes))
        return ", ".join(f"{column} {dtype}" for column, dtype in types.items())

    def _store_in_order(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a backlog in chunks by arrival order. A retry uses the same chunk boundaries."""
        with cached(batch_df):
            num_chunks, chunk_col = self._parts([batch_df])
            for chunk_id in range(num_chunks):
                self.store(
                    batch_df.filter(chunk_col == chunk_id),
                    batch_id * ARRIVAL_SLOTS + chunk_id,
                )

    def _parts(
        self, dfs: Sequence[DataFrame], target_chunks: int = 1
    ) -> tuple[int, Column]:
        """Split rows by arrival into chunks of roughly `rows_per_batch` rows or fewer.

        Returns the number of chunks and a column expression for each row's chunk ID.
        """
        arrival_col = (
            time_bucket(self.arrival, 1)
            if self.arrival == "loaded_at"
            else col(self.arrival)
        )
        arrivals_df = reduce(DataFrame.union, (df.select(self.arrival) for df in dfs))
        min_arrival, max_arrival, total_rows = arrivals_df.agg(
            F.min(arrival_col), F.max(arrival_col), count("*")
        ).first()
        chunk_size = min(math.ceil(total_rows / target_chunks), self.rows_per_batch)
        if total_rows <= chunk_size:
            return 1, lit(0)
        bucket_col = floor(
            (arrival_col - min_arrival)
            / ((max_arrival - min_arrival + 1) / ARRIVAL_SLOTS)
        )
        chunk_starts, rows_in_chunk = [], chunk_size
        for bucket_id, row_count in sorted(
            arrivals_df.groupBy(bucket_col).count().collect()
        ):
            if rows_in_chunk >= chunk_size:
                chunk_starts, rows_in_chunk = [*chunk_starts, bucket_id], 0
            rows_in_chunk += row_count
        chunk_by_bucket = [
            bisect_right(chunk_starts, bucket_id) - 1
            for bucket_id in range(ARRIVAL_SLOTS + 1)
        ]
        return (
            len(chunk_starts),
            bigint_array_literal(chunk_by_bucket)[bucket_col.cast("int")],
        )


class AggregatingJob(StreamJob):
    """A job whose `transform` is a streaming aggregation. Updates are upserted into `table`."""

    output_mode = "update"
    table: KeyedTable

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_id, batch_df):
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()
