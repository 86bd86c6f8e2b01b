"""Publishes the current cards to `<output>/site`, the directory served by the web host.

A release stages its files and their manifest table in `<output>/site_releases/<n>`. Once complete,
its cards are swapped in as the live site. Nothing is deleted: the previously live cards move back
to their own release directory, so they remain available for rollback.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions.messages import card_location
from tillcards.sinks.card_files import (
    stored_filename,
    export_card_files,
    needs_hashed_name,
    with_card_files,
)
from tillcards.sinks.filesystem import list_child_numbers, create_marker, exists, move

logger = logging.getLogger(__name__)

SITE = "site"
RELEASES_DIR = "site_releases"


def release_site(cards_df: DataFrame, output: str, base_url: str) -> None:
    """Replace the site with the given cards, one per `card_key`. Safe to retry at any point.

    Raises `FileExistsError`, without modifying the site, if its directory was not created by a
    release. Logs the number of renamed cards; `read_site_redirects` lists them for the web host.
    """
    spark = cards_df.sparkSession
    site_dir = f"{output}/{SITE}"
    live_release_dir = get_live_release(spark, output)
    if exists(spark, site_dir) and not live_release_dir:
        raise FileExistsError(
            f"{site_dir} was not made by a release, so it will not be replaced"
        )
    release_id = (
        max(list_child_numbers(spark, f"{output}/{RELEASES_DIR}"), default=0) + 1
    )
    release_dir = f"{output}/{RELEASES_DIR}/{release_id}"

    location_cols = {
        "url": card_location("card_key", base_url)["url"],
        "renamed": needs_hashed_name("card_key"),
        "stored_as": stored_filename("card_key"),
    }
    files_df = cards_df.select("card_key", "kind", "store", "report_date").withColumns(
        location_cols
    )
    files_df.write.parquet(f"{release_dir}/files")
    files_df.filter("renamed").select("url", "stored_as").write.parquet(
        f"{release_dir}/redirects"
    )
    export_card_files(cards_df, f"{release_dir}/cards")
    create_marker(spark, f"{release_dir}/_complete")

    if live_release_dir:
        move(spark, site_dir, f"{live_release_dir}/cards")
    move(spark, f"{release_dir}/cards", site_dir)
    if redirect_count := read_site_redirects(spark, output).count():
        logger.warning(
            "%d links need the redirects in %s/redirects", redirect_count, release_dir
        )


def get_live_release(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the live release, or None if there is none."""
    if exists(spark, f"{output}/{SITE}"):
        for release_id in reversed(
            list_child_numbers(spark, f"{output}/{RELEASES_DIR}")
        ):
            release_dir = f"{output}/{RELEASES_DIR}/{release_id}"
            if exists(spark, f"{release_dir}/_complete") and not exists(
                spark, f"{release_dir}/cards"
            ):
                return release_dir
    return None


def site_files(
    spark: SparkSession, output: str, read_content: bool = False
) -> DataFrame:
    """List the published cards with their `url`, file name, file size and, optionally, `html`."""
    files_df = with_card_files(
        _read_live_table(spark, output, "files"), f"{output}/{SITE}", read_content
    )
    return files_df.filter("size_bytes IS NOT NULL")


def read_site_redirects(spark: SparkSession, output: str) -> DataFrame:
    """Read the mapping from `url` to `stored_as` for cards whose files were renamed."""
    return _read_live_table(spark, output, "redirects")


def _read_live_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    if not (release_dir := get_live_release(spark, output)):
        raise FileNotFoundError(f"No site has been released in {output}")
    return spark.read.parquet(f"{release_dir}/{name}")
