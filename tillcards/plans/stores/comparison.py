"""Store comparisons: peer groups, segments and order value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, percentile_approx

from tillcards.functions.dates import month_start
from tillcards.functions.numbers import sums
from tillcards.models.segments import with_segments
from tillcards.operators.indicators import unrounded_indicators
from tillcards.operators.neighbours import find_nearest_neighbours
from tillcards.plans.inputs import Inputs
from tillcards.sources.warehouse import Source

SALES_MIX_COLUMNS = ("gensale", "otcsale", "offersale", "newcustsale")
SHARE_COLUMNS = ("genericcontri", "otccontri", "offercontri", "newcustcontri")
SEGMENT_FEATURES = ("aov", "basketsize", *SHARE_COLUMNS)
PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def approx_store_peers(
    spark: SparkSession, source: Source, num_peers: int = 5
) -> DataFrame:
    """Find each store's nearest neighbours by sales mix, as a peer group for benchmarking.

    The sales mix is the share of generic, OTC, offer and new-customer sales. Approximate matches
    would be sufficient, but the search is exact and still avoids an all-pairs comparison.
    """
    sales_mix = array(*[col(name) / col("amount") for name in SALES_MIX_COLUMNS]).alias(
        "position"
    )
    stores = _get_stores_with_sales(spark, source).select(
        col("store").alias("id"), sales_mix
    )
    peers = find_nearest_neighbours(stores, len(SALES_MIX_COLUMNS), num_peers)
    return peers.withColumnsRenamed({"id": "store", "neighbour": "peer"})


def store_segments(
    spark: SparkSession, source: Source, num_segments: int = 5
) -> DataFrame:
    """Segment stores by order value, basket size and sales mix."""
    stores = _get_stores_with_sales(spark, source).filter("billnumber > 0")
    features = stores.select("store", *unrounded_indicators(*SEGMENT_FEATURES))
    return with_segments(features, "store", SEGMENT_FEATURES, num_segments)


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of the average order value of till sessions, per store and month.

    Rows with a null store cover the whole chain. Each task shuffles a fixed-size sketch per group
    instead of the group's rows. The relative rank error of a percentile is at most `rank_error`.
    """
    sessions = (
        Inputs(spark, source)
        .sales(["amount", "billnumber"])
        .filter("billnumber > 0")
        .select(
            month_start("billdate").alias("month_start"),
            "store",
            (col("amount") / col("billnumber")).alias("value"),
        )
    )
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), round(1 / rank_error)
    )
    agg_exprs = [
        count("*").alias("sessions"),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
    ]
    keys = ["month_start", "store"]
    return sessions.groupingSets([keys, ["month_start"]], *keys).agg(*agg_exprs)


def _get_stores_with_sales(spark: SparkSession, source: Source) -> DataFrame:
    measures = ["amount", "billnumber", "quantity", *SALES_MIX_COLUMNS]
    totals = Inputs(spark, source).sales(measures).groupBy("store").agg(*sums(measures))
    return totals.filter("amount > 0")
