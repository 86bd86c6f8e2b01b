"""Connected components and neighbour counts for nodes that share links.

Both functions take `node, link` rows: a bigint node ID and an associated value, such as a store
and one of its employees. Nodes that share a link are adjacent. A link may be shared by a large
fraction of all nodes, so neither function enumerates the node pairs of a high-degree link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    count,
    explode,
    expr,
    struct,
    zeroifnull,
)

from tillcards.functions.numbers import sums
from tillcards.operators.joins import BroadcastHint, make_broadcast_hint, join_summary
from tillcards.operators.ordering import with_global_row_number
from tillcards.session import drop_temp_tables, materialize_temp_table

# Links shared by more nodes than this are "wide" and are processed once rather than per node.
MAX_NARROW_LINK_DEGREE = 32


def find_connected_components(node_links_df: DataFrame) -> DataFrame:
    """Return each `node` with its component's minimum node ID (`group_id`) and `group_size`.

    Null links create no edges, so they can be used to include isolated nodes. Uses the algorithm
    from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
    never increases, and the number of iterations grows only logarithmically with path length.
    """
    link_bounds_df = node_links_df.groupBy("link").agg(
        F.min("node").alias("lower"), F.max("node").alias("upper")
    )
    shared_links_df = link_bounds_df.filter("lower < upper")
    initial_edges_df = (
        join_summary(node_links_df, shared_links_df, ["link"])
        .filter("node > lower")
        .select("node", "lower")
    )
    edges_df = materialize_temp_table(initial_edges_df.distinct())
    broadcast_hint = make_broadcast_hint(edges_df)
    while not _is_star_forest(edges_df):
        prev_edges_df = edges_df
        edges_df = materialize_temp_table(
            _small_star(_large_star(edges_df, broadcast_hint), broadcast_hint)
        )
        drop_temp_tables(prev_edges_df)
    nodes_df = (
        node_links_df.select("node")
        .distinct()
        .join(broadcast_hint(edges_df), "node", "left")
    )
    members_df = nodes_df.select("node", coalesce("lower", "node").alias("group_id"))
    sizes_df = edges_df.groupBy(col("lower").alias("group_id")).agg(
        count("*").alias("others")
    )
    return join_summary(
        members_df, broadcast_hint(sizes_df), ["group_id"], "left"
    ).selectExpr("node", "group_id", "coalesce(others, 0) + 1 AS group_size")


def count_neighbours(node_links_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return the exact number of direct neighbours (`linked`) of each `node` that shares a link.

    Input rows must be distinct. Nodes get dense indices, ordered by their component from
    `find_connected_components`, so the cost is independent of their IDs. Each node's neighbours
    are stored as a bitmap, with one row per block of 32,768 indices. Neighbours from narrow
    (low-degree) links are added individually. Bitmaps of wide (high-degree) links are merged once
    per distinct combination of links and reused by all nodes with that combination.
    """
    bit_positions_df = with_global_row_number(
        components_df.filter("group_size > 1"), ["group_id", "node"]
    ).selectExpr(
        "node",
        "bitmap_bucket_number(place) AS block",
        "bitmap_bit_position(place) AS bit",
    )
    link_degrees_df = node_links_df.groupBy("link").count().filter("count > 1")
    links_df = link_degrees_df.select(
        "link", (col("count") > MAX_NARROW_LINK_DEGREE).alias("wide")
    )
    shared_links_df = materialize_temp_table(
        join_summary(node_links_df, links_df, ["link"]).join(bit_positions_df, "node")
    )
    wide_links_df = shared_links_df.filter("wide")
    narrow_links_df = shared_links_df.filter("NOT wide")
    bitmap_agg = bitmap_construct_agg("bit")
    bitmap_union = bitmap_or_agg("bits")

    # Identify each combination by a 128-bit digest, since a node's links may not fit in one row.
    digest = [expr(f"bit_xor(if(wide, xxhash64({seed}, link), 0))") for seed in (1, 2)]
    nodes_df = shared_links_df.groupBy("node").agg(struct(*digest).alias("combination"))
    wide_bitmaps_df = materialize_temp_table(
        join_summary(wide_links_df, nodes_df, ["node"])
        .select("combination", "link")
        .distinct()
        .join(
            wide_links_df.groupBy("link", "block").agg(bitmap_agg.alias("bits")), "link"
        )
        .groupBy("combination", "block")
        .agg(bitmap_union.alias("wide_bits"))
        .withColumn("common", bitmap_count("wide_bits"))
    )
    narrow_counts_df = (
        narrow_links_df.select("node", "link")
        .join(narrow_links_df.select("link", "block", "bit"), "link")
        .groupBy("node", "block")
        .agg(bitmap_agg.alias("own_bits"))
        .join(nodes_df, "node")
        .join(wide_bitmaps_df, ["combination", "block"], "left")
        .withColumn("bits", explode(array_compact(array("own_bits", "wide_bits"))))
        .groupBy("node", "block")
        .agg((bitmap_count(bitmap_union) - zeroifnull(F.max("common"))).alias("own"))
        .groupBy("node")
        .agg(*sums(["own"]))
    )
    wide_counts_df = wide_bitmaps_df.groupBy("combination").agg(*sums(["common"]))
    counts_df = join_summary(
        nodes_df.join(narrow_counts_df, "node", "left"),
        wide_counts_df,
        ["combination"],
        "left",
    )
    return counts_df.selectExpr(
        "node", "coalesce(common, 0) + coalesce(own, 0) - 1 AS linked"
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges_df: DataFrame, broadcast_hint: BroadcastHint) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "lower")
    joined_df = join_summary(
        edges_df, broadcast_hint(min_neighbours_df), ["lower"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, lower) AS lower")


def _small_star(edges_df: DataFrame, broadcast_hint: BroadcastHint) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined_df = join_summary(
        edges_df, broadcast_hint(_min_neighbours(edges_df)), ["node"]
    )
    return joined_df.selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, lower, false) AS (node, has_lower)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(has_lower) AND count(*) > 1 AS inside")
    )
    return degrees_df.filter("inside").isEmpty()
