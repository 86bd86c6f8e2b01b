"""Save and publish cards.

Cards are stored as rows in Parquet tables rather than as individual files. This avoids millions
of small files and allows keys of any length, containing any character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tillcards.functions.messages import card_location
from tillcards.operators.card_layouts import EMPLOYEE, STORE
from tillcards.operators.cards import SUMMARY_COLUMNS, deduplicate_cards
from tillcards.sinks.tables import replace_table
from tillcards.sinks.versioned import get_latest_version, version_path, write_version

CARD_SCHEMA = (
    "card_key string, kind string, store bigint, report_date date,"
    f" {', '.join(f'{name} bigint' for name in SUMMARY_COLUMNS)}, html string"
)
CARD_TABLES = {STORE: "store_cards", EMPLOYEE: "employee_cards"}
PUBLISHED_TABLE = "published_cards"


def save_cards(cards: DataFrame, output_dir: str, kind: str) -> DataFrame:
    """Overwrite the card table for `kind` and return the written cards."""
    return replace_table(
        cards.sortWithinPartitions("card_key"), output_dir, CARD_TABLES[kind]
    )


def read_stored_cards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the most recently saved store and employee cards, published or not."""
    return _read_cards(
        spark, *(f"{output_dir}/{table}" for table in CARD_TABLES.values())
    )


def publish(cards: DataFrame, output_dir: str) -> DataFrame:
    """Replace all published cards with `cards` and return the newly published version.

    Readers see the previous version until the new one is fully written.
    """
    write_version(
        deduplicate_cards(cards).sortWithinPartitions("card_key"),
        f"{output_dir}/{PUBLISHED_TABLE}",
    )
    return published_cards(cards.sparkSession, output_dir)


def published_cards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest version of the published cards."""
    table_path = f"{output_dir}/{PUBLISHED_TABLE}"
    if (version := get_latest_version(spark, table_path)) is None:
        raise FileNotFoundError(f"No cards have been published in {output_dir}")
    return _read_cards(spark, version_path(table_path, version))


def build_manifest(cards: DataFrame, base_url: str) -> DataFrame:
    """Build a manifest with each card's file name, URL and size."""
    return (
        cards.withColumns(card_location("card_key", base_url))
        .withColumn("size_bytes", octet_length("html").cast("bigint"))
        .select("card_key", "kind", "store", "filename", "url", "size_bytes")
    )


def fetch_card(
    spark: SparkSession, output_dir: str, card_key: str, kind: str | None = None
) -> str | None:
    """Return a card's published HTML, or its stored HTML if `kind` is given; None if not found.

    Files are sorted by key, so Parquet page indexes make this an efficient point lookup.
    """
    if kind:
        cards = _read_cards(spark, f"{output_dir}/{CARD_TABLES[kind]}")
    else:
        cards = published_cards(spark, output_dir)
    card = cards.filter(col("card_key") == card_key).select("html").first()
    return card.html if card else None


def _read_cards(spark: SparkSession, *paths: str) -> DataFrame:
    """Read cards from the given table paths, ignoring everything but Parquet part files."""
    return (
        spark.read.schema(CARD_SCHEMA)
        .option("pathGlobFilter", "part-*.parquet")
        .parquet(*paths)
    )
