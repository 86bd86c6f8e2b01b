"""Clean, combine and aggregate the three target feeds.

Reports handle duplicate targets in two ways. The scorecard keeps every target row, so a store-day
entered twice has its sales double-counted (`unified_targets`, `aggregate_targets`). Planning
reports deduplicate to the maximum target per store-day (`get_max_targets`).
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillcards.functions.dates import parse_date
from tillcards.functions.numbers import finite, truncate_to_bigint, truncated_or_zero
from tillcards.operators.joins import Join, join_summary, plain_join, spread_join
from tillcards.operators.parsing import with_valid_dates
from tillcards.operators.picking import last_per_key
from tillcards.operators.sales import STORE_DAY_KEYS, get_measure_columns

TARGET_DAY_KEYS = ["target_date", "store"]
CATEGORY_TARGETS = ("hdtarget", "offertarget", "otctarget", "generictarget")

# Feed names for company-owned and franchise-owned stores.
COMPANY_FEED = "coco"
FRANCHISE_FEED = "fofo"

# SQL expressions over `summarize_target_entries` that give each feed's store-day totals in
# `unified_targets`. Company rows join to the category rows of the same store-day, so duplicates
# fan out. Multiplying by the row counts gives the same totals without running the join.
FEED_TOTALS = {
    COMPANY_FEED: {
        "times_counted": "company_rows * greatest(category_rows, 1)",
        "daytargetmultiplier": "company_sales * greatest(category_rows, 1)",
        "offertarget": "company_offer * company_rows",
        "otctarget": "company_otc * company_rows",
        "generictarget": "generictarget * company_rows",
    },
    FRANCHISE_FEED: {
        "times_counted": "franchise_rows",
        "daytargetmultiplier": "franchise_sales",
        "offertarget": "franchise_offer",
        "otctarget": "franchise_otc",
        "generictarget": "0",
    },
}


class TargetFeeds(NamedTuple):
    """The results of `company_targets`, `category_targets` and `franchise_targets`."""

    company: DataFrame
    category: DataFrame
    franchise: DataFrame


def company_targets(target_till_dec: DataFrame) -> DataFrame:
    """Return the sales targets for company stores, truncated to integers."""
    target = truncated_or_zero("daytargetmultiplier").alias("daytargetmultiplier")
    return _filter_valid_targets(target_till_dec.select(*TARGET_DAY_KEYS, target))


def category_targets(offer_otc_target: DataFrame) -> DataFrame:
    """Return the category targets for company stores, truncated to integers."""
    typed = offer_otc_target.select(
        "target_date",
        truncate_to_bigint("store").alias("store"),
        *[truncated_or_zero(name).alias(name) for name in CATEGORY_TARGETS],
    )
    return _filter_valid_targets(typed)


def franchise_targets(fofo_targets: DataFrame) -> DataFrame:
    """Return the sales, offer and OTC targets for franchise stores."""
    return _filter_valid_targets(_to_company_schema(fofo_targets))


def conform_franchise_rows(fofo_targets: DataFrame) -> DataFrame:
    """Conform rows as `franchise_targets` does, keeping invalid dates and missing stores as nulls."""
    return _to_company_schema(fofo_targets).withColumn(
        "target_date", parse_date("target_date")
    )


def with_category_targets(
    company: DataFrame, category: DataFrame, join: Join = spread_join
) -> DataFrame:
    """Left join company sales targets to category targets on date and store."""
    return join(company, category, TARGET_DAY_KEYS, "left")


def union_target_feeds(company: DataFrame, franchise: DataFrame) -> DataFrame:
    """Union company and franchise rows, tagged by `feed`, filling missing columns with null."""
    return company.withColumn("feed", lit(COMPANY_FEED)).unionByName(
        franchise.withColumn("feed", lit(FRANCHISE_FEED)), allowMissingColumns=True
    )


def unified_targets(feeds: TargetFeeds, join: Join = spread_join) -> DataFrame:
    """Combine the three feeds into one target table without deduplicating."""
    company = with_category_targets(feeds.company, feeds.category, join)
    unioned = union_target_feeds(company, feeds.franchise)
    projected = unioned.select(
        *TARGET_DAY_KEYS, "feed", "daytargetmultiplier", *CATEGORY_TARGETS
    )
    return projected.fillna(0, ["generictarget"])


def select_card_targets(feeds: TargetFeeds) -> DataFrame:
    """Deduplicate `unified_targets` to the row shown on each store-day's card.

    Keeps the row with the highest sales target, breaking ties by offer target and then OTC target,
    all truncated to integers. Only the top-ranked category row can be selected, so the category
    feed is deduplicated first to avoid join fan-out.
    """
    category = last_per_key(
        feeds.category, TARGET_DAY_KEYS, ["offertarget", "otctarget"]
    )
    order_by = [
        "daytargetmultiplier",
        *map(truncated_or_zero, ("offertarget", "otctarget")),
    ]
    targets = unified_targets(feeds._replace(category=category), plain_join)
    return last_per_key(targets, TARGET_DAY_KEYS, order_by)


def join_actuals(targets: DataFrame, store_days: DataFrame) -> DataFrame:
    """Inner join target rows to daily sales on date and store."""
    return join_summary(
        targets.withColumnRenamed("target_date", "billdate"), store_days, STORE_DAY_KEYS
    )


def summarize_target_entries(feeds: TargetFeeds) -> DataFrame:
    """Compute per-feed row counts and sums, and the min and max sales target, per store-day."""
    company = feeds.company.selectExpr("*", "daytargetmultiplier AS company_sales")
    category = feeds.category.withColumnsRenamed(
        {"offertarget": "company_offer", "otctarget": "company_otc"}
    )
    franchise = feeds.franchise.withColumnsRenamed(
        {"offertarget": "franchise_offer", "otctarget": "franchise_otc"}
    ).selectExpr("*", "daytargetmultiplier AS franchise_sales")
    entries = company.unionByName(category, True).unionByName(franchise, True)
    value_columns = [name for name in entries.columns if name not in TARGET_DAY_KEYS]
    daily_summary = entries.groupBy(*TARGET_DAY_KEYS).agg(
        count("company_sales").alias("company_rows"),
        count("company_offer").alias("category_rows"),
        count("franchise_sales").alias("franchise_rows"),
        F.min("daytargetmultiplier").alias("min_target"),
        F.max("daytargetmultiplier").alias("max_target"),
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_columns],
    )
    return daily_summary.withColumn(
        "times_counted", expr(_sum_across_feeds_sql("times_counted"))
    )


def aggregate_targets(feeds: TargetFeeds, by_feed: bool = False) -> DataFrame:
    """Sum `unified_targets` by `billdate` and `store`, with the row count in `times_counted`.

    If `by_feed` is true, company and franchise targets get separate rows, tagged by `feed`.
    """
    if by_feed:
        total_exprs = [
            f"inline(array({', '.join(map(_feed_struct_sql, FEED_TOTALS))}))"
        ]
    else:
        total_exprs = [
            f"{_sum_across_feeds_sql(name)} AS {name}"
            for name in FEED_TOTALS[COMPANY_FEED]
        ]
    daily_totals = summarize_target_entries(feeds).selectExpr(
        "target_date AS billdate", "store", *total_exprs
    )
    return daily_totals.filter("times_counted > 0")


def join_weighted_actuals(target_totals: DataFrame, store_days: DataFrame) -> DataFrame:
    """Join `aggregate_targets` output to daily sales, weighting sales by the target row count."""
    weighted_measures = {
        name: expr(f"{name} * times_counted")
        for name in get_measure_columns(store_days)
    }
    return target_totals.join(store_days, STORE_DAY_KEYS).withColumns(weighted_measures)


def get_max_targets(*feeds: DataFrame) -> DataFrame:
    """Return the maximum sales target per store-day across feeds, as `billdate, store, target`."""
    columns = ["target_date AS billdate", "store", "daytargetmultiplier"]
    entries = reduce(DataFrame.union, (feed.selectExpr(*columns) for feed in feeds))
    return entries.groupBy(*STORE_DAY_KEYS).agg(
        F.max("daytargetmultiplier").alias("target")
    )


def _sum_across_feeds_sql(column: str) -> str:
    return " + ".join(feed_exprs[column] for feed_exprs in FEED_TOTALS.values())


def _feed_struct_sql(feed: str) -> str:
    fields_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in FEED_TOTALS[feed].items()
    )
    return f"struct('{feed}' AS feed, {fields_sql})"


def _to_company_schema(fofo_targets: DataFrame) -> DataFrame:
    """Map franchise target columns to the company schema.

    Offer and OTC targets stay fractional because they are truncated only after aggregation.
    """
    return fofo_targets.select(
        *TARGET_DAY_KEYS,
        truncated_or_zero("sale_ext").alias("daytargetmultiplier"),
        finite("offer_ext").alias("offertarget"),
        finite("otc_ext").alias("otctarget"),
    )


def _filter_valid_targets(targets: DataFrame) -> DataFrame:
    return with_valid_dates(targets.filter("store IS NOT NULL"), "target_date")
