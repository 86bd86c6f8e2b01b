"""Idempotent, crash-safe batch upserts into plain Parquet, which has no MERGE."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, substring_index
from pyspark.sql.types import StructType

from tillcards.sinks.filesystem import (
    list_child_names,
    list_child_numbers,
    create_marker,
    read_text,
    write_text,
)
from tillcards.sinks.tables import (
    MONTH_COLUMN,
    collect_distinct_dates,
    empty_table,
    filter_by_dates,
    write_table,
)

Combine = Callable[[Column, Column], Column]

# Segment directories for each month, relative to the table path.
SegmentsByMonth = dict[str, list[str]]

RECORDS_PER_FOLDER = 1000


def add(stored: Column, new: Column) -> Column:
    """Combine sums or counts by addition. Use `least` and `greatest` for minima and maxima."""
    return coalesce(stored + new, new)


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by batches with increasing IDs.

    A batch writes only its changed rows, as one segment per affected month. It then commits a
    manifest of the table's segments to `_applied`, and readers take the latest row per key from
    those segments. An interrupted batch is therefore invisible and can be retried, and directories
    not listed in the latest manifest can be deleted. A batch whose ID is not greater than the last
    committed ID is skipped, and the call returns False. Concurrent writers are not supported.

    Args:
        schema: The table schema, as Spark DDL.
        keys: The primary key columns.
        date_key: A non-null date column determined by the keys. Rows are partitioned by its month,
            so a batch processes only the affected months. Needed for tables that grow over time.
        rewrite_after: A month with more segments than this is compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date_key: str | None = None,
        rewrite_after: int = 50,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._date_key = date_key
        self._rewrite_after = rewrite_after

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        commit_log_dir = f"{self._path}/_applied"
        for subdir in reversed(list_child_numbers(self._spark, commit_log_dir)):
            if batch_ids := list_child_numbers(
                self._spark, f"{commit_log_dir}/{subdir}"
            ):
                return batch_ids[-1]
        return -1

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the given ISO date strings."""
        if dates is None:
            return self._current(self._pieces())
        months = {_month_of(day) for day in dates}
        return filter_by_dates(
            self._in_months(months.__contains__), self._date_key, dates
        )

    def read_since(self, start_date: str) -> DataFrame:
        """Read the current rows dated on or after `start_date`."""
        df = self._in_months(lambda month: month >= _month_of(start_date))
        return df.filter(f"{self._date_key} >= DATE '{start_date}'")

    def replace(self, batch_id: int, df: DataFrame) -> bool:
        """Overwrite the table with `df`, which must have one row per key."""
        return self._apply(batch_id, df, {})

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Insert or replace rows by key. `df` must have one row per key."""
        return self._apply(batch_id, df, self._pieces())

    def merge(
        self, batch_id: int, df: DataFrame, combiners: Mapping[str, Combine]
    ) -> bool:
        """Insert rows with new keys and merge the rest into the existing rows.

        `combiners` maps a column to a function of its stored value (null for a new key) and its
        incoming value. Other columns take the incoming value.
        """
        if batch_id <= self.last_batch():
            return False
        affected_df = self.read(
            self._date_key and collect_distinct_dates(df, self._date_key)
        )
        existing_df = affected_df.select(*self._keys, struct(*combiners).alias("was"))
        merged_df = df.join(existing_df, self._keys, "left").withColumns(
            {
                name: combine(col(f"was.{name}"), col(name))
                for name, combine in combiners.items()
            }
        )
        return self.upsert(batch_id, merged_df)

    def _apply(self, batch_id: int, df: DataFrame, segments: SegmentsByMonth) -> bool:
        if batch_id <= self.last_batch():
            return False
        for month, new_segments in self._write(batch_id, df, "changes").items():
            segments[month] = segments.get(month, []) + new_segments
        to_compact = {
            month: dirs
            for month, dirs in segments.items()
            if len(dirs) > self._rewrite_after
        }
        if to_compact:
            segments |= self._write(batch_id, self._current(to_compact), "rewrites")
        write_text(self._spark, f"{self._record(batch_id)}.json", json.dumps(segments))
        create_marker(self._spark, self._record(batch_id))
        return True

    def _write(
        self, batch_id: int, df: DataFrame, segment_type: str
    ) -> SegmentsByMonth:
        day = col(self._date_key).cast("string") if self._date_key else lit("any")
        metadata_cols = {
            "batch": lit(batch_id).cast("bigint"),
            MONTH_COLUMN: substring_index(day, "-", 2),
        }
        batch_dir = f"{segment_type}/{batch_id}"
        write_table(
            df.to(self._fields).withColumns(metadata_cols),
            self._path,
            batch_dir,
            MONTH_COLUMN,
        )
        names = list_child_names(self._spark, f"{self._path}/{batch_dir}")
        return {
            name.split("=")[1]: [f"{batch_dir}/{name}"] for name in names if "=" in name
        }

    def _record(self, batch_id: int) -> str:
        return f"{self._path}/_applied/{batch_id // RECORDS_PER_FOLDER}/{batch_id}"

    def _pieces(self) -> SegmentsByMonth:
        if (batch_id := self.last_batch()) < 0:
            return {}
        return json.loads(read_text(self._spark, f"{self._record(batch_id)}.json"))

    def _in_months(self, predicate: Callable[[str], bool]) -> DataFrame:
        return self._current(
            {month: dirs for month, dirs in self._pieces().items() if predicate(month)}
        )

    def _current(self, segments: SegmentsByMonth) -> DataFrame:
        paths = [
            f"{self._path}/{segment}" for dirs in segments.values() for segment in dirs
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        df = self._spark.read.schema(f"{self._schema}, batch bigint").parquet(*paths)
        if len(paths) > len(segments):
            value_cols = [name for name in self._fields.names if name not in self._keys]
            latest_exprs = [
                expr(f"max_by({name}, batch) AS {name}") for name in value_cols
            ]
            df = df.groupBy(*self._keys).agg(*latest_exprs)
        return df.select(*self._fields.names)


def _month_of(day: str) -> str:
    return "-".join(day.split("-")[:2])
