"""Reads the warehouse tables from Parquet, a catalog, a JDBC database or supplied DataFrames."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, monotonically_increasing_id

from tillcards.functions import any_of
from tillcards.functions.dates import date_string_variants, parse_date
from tillcards.periods import Span
from tillcards.session import materialize_temp_table
from tillcards.sinks.filesystem import qualify_path
from tillcards.sources.jdbc import JdbcSource
from tillcards.sources.schemas import (
    DATE_COLUMNS,
    SCHEMAS,
    UNREPORTED_COLUMNS,
    resolve_read_types,
    require_columns,
)

CATALOG_PREFIX = "catalog:"
MAX_LISTED_DAYS = 62


class Warehouse:
    """Exposes the seven input tables with their declared schemas and unmodified values.

    A table needs only the columns a job uses; a missing one fails the job at planning time. If a
    master table has no `src_order`, it is derived from the stored row order.

    Args:
        source: A directory containing `<table>.parquet` for each table; `catalog:<database>` for
            tables in the session catalog; a `JdbcSource`; DataFrames by table name; or another
            `Warehouse`, whose opened tables are reused.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        is_warehouse = isinstance(source, Warehouse)
        self._spark = spark
        self._source = source._source if is_warehouse else source
        self._opened: dict[str, DataFrame] = source._opened if is_warehouse else {}

    @property
    def folder(self) -> str | None:
        """The Parquet source directory, or None for other source types."""
        source = self._source
        if isinstance(source, Mapping | JdbcSource) or str(source).startswith(
            CATALOG_PREFIX
        ):
            return None
        return str(source)

    def checked(self) -> Warehouse:
        """Fail fast, before any write, if a table or column the daily report needs is missing."""
        for name, columns in SCHEMAS.items():
            required = [
                column for column in columns if column not in UNREPORTED_COLUMNS
            ]
            require_columns(name, self._stored(name).columns, required)
        return self

    def require_other_folder(self, destination: str) -> None:
        """Raise `ValueError` if copying tables to `destination` would overwrite the warehouse."""
        spark = self._spark
        if self.folder and qualify_path(spark, self.folder) == qualify_path(
            spark, destination
        ):
            raise ValueError(
                f"{destination} cannot be both the source and the destination"
            )

    def table(self, name: str) -> DataFrame:
        """Read a full table, selecting the declared columns present in the source."""
        return _with_declared_types(name, self._stored(name))

    def dated(self, name: str, *spans: Span) -> DataFrame:
        """Read rows with a valid date in any of the date ranges, using predicate pushdown."""
        df = self._stored(name)
        column = DATE_COLUMNS[name]
        require_columns(name, df.columns, [column])
        build_predicate = (
            _date_text_predicate if dict(df.dtypes)[column] == "string" else Span.holds
        )
        predicate = any_of(build_predicate(span, column) for span in spans)
        return _with_declared_types(name, df.filter(predicate))

    def month_prefixed(self, name: str, *months: date) -> DataFrame:
        """Read rows whose date string, valid or not, has the 'yyyy-MM' prefix of a given month."""
        date_col = col(DATE_COLUMNS[name])
        return self.table(name).filter(
            any_of(date_col.startswith(f"{month:%Y-%m}") for month in months)
        )

    def _stored(self, name: str) -> DataFrame:
        """Return a table with its declared column names, before casting to the declared types."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        spark, source = self._spark, self._source
        if self.folder is not None:
            df = spark.read.parquet(f"{self.folder}/{name}.parquet")
        elif isinstance(source, Mapping):
            df = source[name]
        elif isinstance(source, JdbcSource):
            df = source.read(spark, name)
        else:
            df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
        if "src_order" in SCHEMAS[name] and "src_order" not in map(
            normalize_name, df.columns
        ):
            df = _with_file_order(df) if self.folder else _with_read_order(df)
        return _with_declared_names(name, df)


Source = str | JdbcSource | Mapping[str, DataFrame] | Warehouse


def normalize_name(name: str) -> str:
    """Trim and lowercase a name, replacing spaces with underscores: 'OTC ext' -> 'otc_ext'."""
    return name.strip().lower().replace(" ", "_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Apply `normalize_name` to every column name."""
    return df.toDF(*map(normalize_name, df.columns))


def _with_file_order(df: DataFrame) -> DataFrame:
    """Add `src_order`, numbering rows by file path and then by row index within the file."""
    file_path = col("_metadata.file_path")
    row_counts = dict(sorted(df.groupBy(file_path).count().collect()))
    offsets_json = json.dumps(
        dict(zip(row_counts, accumulate(row_counts.values(), initial=0)))
    )
    offset = from_json(lit(offsets_json), "map<string, bigint>")[file_path]
    return df.withColumn("src_order", offset + col("_metadata.row_index"))


def _with_read_order(df: DataFrame) -> DataFrame:
    """Add `src_order` in read order, materialized so all consumers see the same values."""
    return materialize_temp_table(
        df.withColumn("src_order", monotonically_increasing_id())
    )


def _with_declared_names(name: str, df: DataFrame) -> DataFrame:
    """Normalize column names and cast the date column to a date if it is a timestamp.

    Warehouses often name the target date column `date`, and may store any date as a timestamp.
    """
    if df.dtypes == list(SCHEMAS[name].items()):
        return df
    df = normalize_names(df)
    date_col = DATE_COLUMNS.get(name)
    if date_col == "target_date" and date_col not in df.columns:
        df = df.withColumnRenamed("date", date_col)
    if dict(df.dtypes).get(date_col, "").startswith("timestamp"):
        df = df.withColumn(date_col, col(date_col).cast("date"))
    return df


def _with_declared_types(name: str, df: DataFrame) -> DataFrame:
    """Cast columns to their declared types.

    Numbers may arrive as decimals or strings. Malformed strings raise instead of counting as 0.
    """
    types = resolve_read_types(name, dict(df.dtypes)).items()
    if df.dtypes == list(types):
        return df
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in types)
    )


def _date_text_predicate(span: Span, column: str) -> Column:
    """Build a date range predicate on a string column that pushes down to Parquet and JDBC.

    A predicate on the parsed date would not push down. Short ranges use an IN list of every string
    variant of their dates. Longer ones use a coarse string range followed by the exact date check.
    """
    if span.start and span.end and 0 <= (span.end - span.start).days < MAX_LISTED_DAYS:
        literals = ", ".join(
            f"'{variant}'"
            for day in span.days()
            for variant in date_string_variants(day)
        )
        return expr(f"{column} IN ({literals})")
    start = span.start or date.min
    end = span.end or date.max
    prefilter = col(column).between(
        f"{start.year:04}-{start.month:02}", f"{end.year:04}-99"
    )
    return prefilter & span.holds(parse_date(column))
