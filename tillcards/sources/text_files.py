"""Reads sales exports and the franchise target sheet from CSV.

Quoted fields may contain line breaks, so files are not splittable and each is read by one task.
Split large exports into multiple files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from tillcards.sources.schemas import SCHEMAS, require_columns, schema_ddl
from tillcards.sources.warehouse import Warehouse, normalize_name

# RFC 4180. Every file must have a header, with its columns in the same order.
CSV_DIALECT = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}

MALFORMED_RECORD = "malformed_record"


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales export with the `sales_details` schema plus a `malformed_record` column.

    That column contains the raw record if any field fails to parse, and is null otherwise.
    Empty fields are read as null, and `NaN` and `Infinity` are parsed as numbers.
    """
    schema = f"{schema_ddl('sales_details')}, {MALFORMED_RECORD} string"
    return spark.read.csv(
        path, schema, columnNameOfCorruptRecord=MALFORMED_RECORD, **CSV_DIALECT
    )


def read_franchise_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the franchise target sheet with the `fofo_targets` schema.

    Columns are matched by header name, in any order, and extras are ignored. A missing column or
    malformed number raises an error, since a sheet is small enough to correct and resubmit.
    """
    types = SCHEMAS["fofo_targets"]
    fields = [
        StructField(name, DataType.fromDDL(types.get(normalize_name(name), "string")))
        for name in spark.read.csv(path, **CSV_DIALECT).columns
    ]
    sheet_df = spark.read.csv(path, StructType(fields), mode="FAILFAST", **CSV_DIALECT)
    targets_df = Warehouse(spark, {"fofo_targets": sheet_df}).table("fofo_targets")
    require_columns(path, targets_df.columns, SCHEMAS["fofo_targets"])
    return targets_df
