"""Idempotent table writes: a rerun overwrites its own output instead of appending to it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit

from tillcards.periods import Span
from tillcards.sinks.filesystem import exists

# Partition column for tables partitioned by month.
MONTH_COLUMN = "month"


def write_table(df: DataFrame, output: str, name: str, *partition_by: str) -> None:
    """Overwrite the entire Parquet table `name` with `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(f"{output}/{name}", partitionBy=list(partition_by))


def replace_table(
    df: DataFrame, output: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table using `write_table`, then read it back."""
    write_table(df, output, name, *partition_by)
    return _read_with_same_schema(df, f"{output}/{name}")


def replace_report_dates(
    df: DataFrame, output: str, name: str, date_range: Span
) -> DataFrame:
    """Overwrite and return all `report_date` partitions in a range, even those with no new rows.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    spark = df.sparkSession
    path = f"{output}/{name}"
    in_range = date_range.holds("report_date")
    existing_files = set(
        _read_with_same_schema(df, path).inputFiles() if exists(spark, path) else ()
    )
    writer = (
        df.filter(in_range).hint("rebalance", "report_date").write.mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, partitionBy="report_date"
    )
    # Dynamic overwrite leaves stale files in partitions that received no rows.
    unchanged_files = existing_files.intersection(
        _read_with_same_schema(df, path).inputFiles()
    )
    for partition_dir in {file.split("/")[-2] for file in unchanged_files}:
        if (
            day := date.fromisoformat(partition_dir.removeprefix("report_date="))
        ) in date_range:
            replace_report_date(df.limit(0), output, name, day)
    return _read_with_same_schema(df, path).filter(in_range)


def replace_report_date(
    df: DataFrame, output: str, name: str, report_date: date
) -> DataFrame:
    """Overwrite and return one `report_date` partition, even if `df` is empty."""
    written_df = replace_table(
        df.drop("report_date"), output, date_partition(name, report_date)
    )
    return written_df.select(lit(report_date).alias("report_date"), "*")


def date_partition(name: str, report_date: date) -> str:
    """Return the partition path for a report date, relative to the output directory."""
    return f"{name}/report_date={report_date.isoformat()}"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[str | None]:
    """Collect a column's distinct dates as strings. Their low cardinality bounds the result."""
    dates_df = df.select(column).distinct().selectExpr(f"CAST({column} AS string)")
    return [day for (day,) in dates_df.collect()]


def filter_by_dates(
    df: DataFrame, column: str, dates: Collection[str | None]
) -> DataFrame:
    """Return the rows where `column` is in `dates`. A None in `dates` matches nulls.

    Inlining the dates as literals enables partition pruning by month, and lets file statistics
    skip most other days.
    """
    date_literals = [f"DATE '{day}'" for day in dates if day] or ["CAST(NULL AS date)"]
    values_by_column = {column: date_literals}
    if MONTH_COLUMN in df.columns:
        values_by_column[MONTH_COLUMN] = [
            f"trunc({day}, 'month')" for day in date_literals
        ]
    for name, values in values_by_column.items():
        null_clause = f" OR {name} IS NULL" if None in dates else ""
        df = df.filter(f"{name} IN ({', '.join(values)}){null_clause}")
    return df


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*df.columns)
