"""Load CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillcards.functions.numbers import truncated_or_zero
from tillcards.operators.targets import conform_franchise_rows
from tillcards.session import resolve_output_dir
from tillcards.sinks.tables import replace_table, write_table
from tillcards.sources.text_files import (
    MALFORMED_RECORD,
    read_franchise_sheet,
    read_sales_export,
)


def load_sales_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV exports of the sales table and return record counts and totals by load date.

    A record with any malformed field is rejected rather than counted as a sale of 0. The files
    are parsed once: valid rows are written to the `<output>/sales_load/outcome=loaded` partition
    and rejected rows, with their raw text, to `outcome=rejected`.
    """
    outcome = when(col(MALFORMED_RECORD).isNull(), "loaded").otherwise("rejected")
    records = read_sales_export(spark, source).withColumn("outcome", outcome)
    stored = replace_table(
        records, resolve_output_dir(spark, output), "sales_load", "outcome"
    )
    is_loaded = col("outcome") == "loaded"
    return stored.groupBy(col("loaded_at").cast("date").alias("load_date")).agg(
        count("*").alias("rows_read"),
        count_if(~is_loaded).alias("rows_rejected"),
        count_if(is_loaded).alias("rows_loaded"),
        *[
            F.sum(when(is_loaded, truncated_or_zero(name)).otherwise(0)).alias(name)
            for name in ("amount", "billnumber")
        ],
    )


def load_franchise_sheet(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the franchise target sheet from CSV and conform it to the common target schema.

    All records are returned, with `problem` set for an invalid date or a missing store. Only valid
    records are written to `<output>/franchise_targets`.
    """
    problem = when(col("target_date").isNull(), "bad_date").when(
        col("store").isNull(), "no_store"
    )
    targets = conform_franchise_rows(read_franchise_sheet(spark, source))
    write_table(
        targets.filter(problem.isNull()),
        resolve_output_dir(spark, output),
        "franchise_targets",
    )
    return targets.withColumn("problem", problem)
