"""Build slowly changing dimension (SCD) Type 2 history from master table entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, max_by

from tillcards.operators.ordering import (
    assign_range_blocks,
    with_next_row,
    with_running_sums,
)


def build_scd2_history(
    entries: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive entries with identical attributes into one version.

    Entries are ordered by `src_order`. A version is valid from `from_order` (inclusive) to
    `to_order` (exclusive), where the next one starts. Comparisons are null-safe, and reverting to
    earlier values creates a new version. Entries are processed in range blocks to handle key skew.
    """
    blocks = assign_range_blocks(entries, [key, "src_order"])
    with_next = with_next_row(blocks, [key], "src_order", ["src_order", *attributes])
    unchanged_sql = " AND ".join(f"next.{name} <=> {name}" for name in attributes)
    flagged = with_next.withColumn(
        "ends", expr(f"if(next IS NOT NULL AND {unchanged_sql}, 0, 1)")
    )
    running_counts = with_running_sums(flagged, [key], ["src_order"], {"ended": "ends"})
    version_no = expr("CAST(ended - ends + 1 AS int) AS version_no")
    versions = running_counts.groupBy(key, version_no, *attributes).agg(
        F.min("src_order").alias("from_order"),
        max_by("next.src_order", "src_order").alias("to_order"),
        count("*").alias("entries"),
    )
    return versions.withColumn("is_current", isnull("to_order"))
