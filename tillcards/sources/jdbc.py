"""Reads warehouse tables over JDBC, using parallel connections for each table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Tables without `src_order` are partitioned by a hash of all these columns. Any single one would be
# skewed: a bulk load shares one timestamp, and a busy store may account for most of a day's rows.
PARTITION_HASH_COLUMNS = (
    "loaded_at",
    "alternatestorecode",
    "store",
    "username",
    "productcode",
    "amount",
    "quantity",
)
HASH_MODULUS = 1009
CODE_DIGITS = 6


@dataclass(frozen=True)
class JdbcSource:
    """A warehouse database. Its JDBC driver JAR must be on the cluster's classpath.

    Attributes:
        url: The JDBC URL.
        properties: Options for Spark's JDBC reader, such as `user` and `password`.
        schema: The database schema containing the tables, if not the default.
        connections: The number of partitions read in parallel for each table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 16

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its source types. Spark pushes later filters down into each query."""
        qualified_name = f"{self.schema}.{table}" if self.schema else table
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        unpartitioned_df = spark.read.jdbc(
            self.url, qualified_name, properties=properties
        )
        hash_sql = _partition_hash_sql(unpartitioned_df.schema)
        if self.connections == 1 or not hash_sql:
            return unpartitioned_df
        partition_sql = f"{{fn MOD({hash_sql}, {self.connections})}}"
        predicates = [f"{partition_sql} = {index}" for index in range(self.connections)]
        return spark.read.jdbc(
            self.url, qualified_name, predicates=predicates, properties=properties
        )


def _partition_hash_sql(schema: StructType) -> str | None:
    """Build SQL for a row's integer partition hash. `{fn ...}` is JDBC's portable escape syntax."""
    if "src_order" in map(str.lower, schema.names):
        return "ABS(src_order)"
    terms = [
        _column_hash_sql(column)
        for column in schema
        if column.name.lower() in PARTITION_HASH_COLUMNS
    ]
    return f"{{fn MOD(({' + '.join(terms)}) * 631, {HASH_MODULUS})}}" if terms else None


def _column_hash_sql(column: StructField) -> str:
    """Build SQL that hashes a column to a non-null, non-negative integer below `HASH_MODULUS`."""
    name = column.name
    match column.dataType:
        case NumericType():
            value_sql = f"CASE WHEN {name} BETWEEN -2000000000 AND 2000000000 THEN ABS({name}) END"
        case StringType():
            value_sql = " + ".join(
                f"{10**i} * {_digit_sql(name, i)}" for i in range(CODE_DIGITS)
            )
        case TimestampNTZType() | TimestampType():
            minutes_sql = f"{{fn HOUR({name})}} * 60 + {{fn MINUTE({name})}}"
            value_sql = f"({minutes_sql}) * 60 + {{fn SECOND({name})}}"
        case _:
            value_sql = "0"
    return f"{{fn MOD(CAST(COALESCE({value_sql}, 0) AS INTEGER), {HASH_MODULUS})}}"


def _digit_sql(column: str, index: int) -> str:
    """Build SQL for the digit at a zero-based index of a string column, or 0 if there is none."""
    char_sql = f"{{fn SUBSTRING({column}, {index + 1}, 1)}}"
    return (
        f"CASE WHEN {{fn LENGTH({column})}} <= {index} THEN 0"
        f" WHEN {char_sql} IN {tuple('123456789')} THEN CAST({char_sql} AS INTEGER) ELSE 0 END"
    )
