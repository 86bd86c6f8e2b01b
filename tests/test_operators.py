"""Tests of the skew-handling operators against brute-force results on skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.compare import assert_same_rows, get_physical_plan, rows
from tillcards.operators.joins import MAX_SMALL_FANOUT, join_summary, spread_join
from tillcards.operators.links import find_connected_components, count_neighbours
from tillcards.operators.neighbours import find_nearest_neighbours
from tillcards.operators.ordering import (
    estimate_max_group_size,
    assign_range_blocks,
    with_global_running_sum,
    with_rank,
)
from tillcards.operators.picking import top_n_per_key
from tillcards.operators.versions import build_scd2_history
from tillcards.session import drop_temp_tables, materialize, materialize_temp_table
from tillcards.sinks.filesystem import exists

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def table(spark):
    """Return a DataFrame factory whose session plans small inputs as if they were large."""
    session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        session.conf.set(name, value)
    return lambda data, schema: materialize(session.createDataFrame(data, schema))


@pytest.fixture
def holdings():
    """Return (node, link) rows: a shuffled path, two hot links, some pairs and an isolated node."""
    rng = Random(2)
    nodes = rng.sample(range(-5000, 5000), 300)
    path = [(node, f"step {n}") for n in range(60) for node in nodes[n : n + 2]]
    hot_links = [(node, "all") for node in nodes[70:170]] + [
        (node, "many") for node in nodes[150:220]
    ]
    pairs = [(rng.choice(nodes[100:]), f"pair {n // 2}") for n in range(80)]
    return [*sorted({*path, *hot_links, *pairs}), (2**40, None), (nodes[0], None)]


def build_adjacency_sets(node_links) -> dict[int, set[int]]:
    """Map each node to a set containing itself and all nodes that share a link with it."""
    adjacency = defaultdict(set)
    for node, link in node_links:
        adjacency[node] |= {
            node,
            *(other for other, other_link in node_links if link and other_link == link),
        }
    return adjacency


def test_connected_components_span_paths_and_hot_links(table, holdings):
    neighbours = build_adjacency_sets(holdings)
    expected = []
    for node in neighbours:
        component, frontier = set(), {node}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - component
            )
        expected.append((node, min(component), len(component)))
    assert rows(
        find_connected_components(table(holdings, "node bigint, link string"))
    ) == sorted(expected)


def test_long_shuffled_path_does_not_stall_query_planning(spark):
    endpoints_expr = "explode(array(xxhash64(id), xxhash64(id + 1))) AS node"
    components_df = find_connected_components(
        materialize(spark.range(20_000).selectExpr(endpoints_expr, "id AS link"))
    )
    sizes_df = components_df.groupBy("group_id", "group_size").count()
    assert rows(sizes_df, "group_size", "count") == [(20_001, 20_001)]


def test_neighbours_sharing_multiple_links_are_counted_once(table, holdings):
    counts = {
        node: len(neighbours) - 1
        for node, neighbours in build_adjacency_sets(holdings).items()
    }
    expected = {node: count for node, count in counts.items() if count}
    links_df = table(holdings, "node bigint, link string")
    assert (
        dict(rows(count_neighbours(links_df, find_connected_components(links_df))))
        == expected
    )


def test_neighbour_counts_are_exact_for_overlapping_hot_links_and_sparse_ids(table):
    rng, nodes = Random(4), range(0, 200_000, 100)
    link_members = [set(rng.sample(nodes, len(nodes) // 3)) for _ in range(20)]
    link_members += [set(rng.sample(nodes, 3)) for _ in range(500)]
    adjacency = {
        node: set().union(*(members for members in link_members if node in members))
        for node in nodes
    }
    node_links = [
        (node, link) for link, members in enumerate(link_members) for node in members
    ]
    links_df = table(node_links, "node bigint, link int")
    counts = dict(rows(count_neighbours(links_df, find_connected_components(links_df))))
    assert counts == {
        node: len(neighbours) - 1
        for node, neighbours in adjacency.items()
        if neighbours
    }


def test_link_can_span_multiple_bitmap_blocks(spark):
    # Nodes below 40,000 share one link, and each node shares another with the one 35,000 away.
    links_expr = "explode(array(if(id < 40000, -1, NULL), id % 35000)) AS link"
    links_df = materialize(spark.range(70_000).selectExpr("id AS node", links_expr))
    counts_df = (
        count_neighbours(links_df, find_connected_components(links_df))
        .groupBy("linked")
        .count()
    )
    assert rows(counts_df) == [(1, 30_000), (39_999, 10_000), (40_000, 30_000)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("partners", [MAX_SMALL_FANOUT, MAX_SMALL_FANOUT + 1])
def test_spread_join_matches_plain_join(table, how, partners):
    left_df = table([(1, 0)] * 40 + [(2, 5), (3, 6), (None, 7)], "key int, own int")
    right_df = table(
        [(1, n // 2) for n in range(partners)] + [(2, 8), (None, 9)], "key int, n int"
    )
    joined_df = spread_join(left_df, right_df, ["key"], how)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    hot_key_partitions = {
        partition_id for key, partition_id in key_partitions if key == 1
    }
    assert (len(hot_key_partitions) > 1) == (partners > MAX_SMALL_FANOUT)


@pytest.mark.parametrize("size", [1, 3, 400])
def test_nearest_neighbours_are_exact_with_duplicates_clusters_and_outliers(
    table, size
):
    rng = Random(3)
    std_devs = [0, 0, 1e-7, 0.05, 0.05, 1e4]
    points = {
        point_id: [0.3 + rng.gauss(0, std_devs[point_id % 6]) for _ in range(3)]
        for point_id in range(size)
    }
    expected = []
    for point_id, position in points.items():
        neighbours = sorted(
            (math.dist(position, points[n]), n) for n in points if n != point_id
        )
        expected += [
            (point_id, rank, n, distance)
            for rank, (distance, n) in enumerate(neighbours[:4], 1)
        ]
    points_df = table(list(points.items()), "id bigint, position array<double>")
    assert_same_rows(
        find_nearest_neighbours(points_df, dimensions=3, count=4).collect(), expected
    )


def test_join_summary_triggers_skew_join_unlike_plain_join(table):
    sessions_df = table(
        [(n, max(n, 4900)) for n in range(5000)], "id bigint, store bigint"
    )
    stores_df = sessions_df.groupBy("store").count()
    plain_df = sessions_df.join(stores_df, "store")
    skew_join_df = join_summary(sessions_df, stores_df, ["store"])
    assert_same_rows(skew_join_df.collect(), plain_df.collect())
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(plain_df)


def test_max_group_size_estimate_detects_hot_key(spark):
    keys_df = spark.range(300_000).selectExpr(
        "id AS even", "greatest(id, 99999) AS skewed"
    )
    assert estimate_max_group_size(keys_df, ["skewed"]) == pytest.approx(
        100_000, abs=100
    )
    assert estimate_max_group_size(keys_df, ["even"]) < 100
    assert estimate_max_group_size(keys_df.filter("false"), ["even"]) == 0


def test_hot_key_is_split_across_range_blocks(table):
    entries_df = table(
        [("hot", order) for order in range(800)], "code string, src_order bigint"
    )
    sizes = rows(
        assign_range_blocks(entries_df, ["code", "src_order"]).groupBy("block").count(),
        "count",
    )
    assert max(sizes) <= (200,)


def test_scd2_versions_span_block_boundaries(table):
    rng = Random(4)
    names = [name for _ in range(40) for name in [rng.choice(["a", "b", None])] * 25]
    entries = [("hot", order, name) for order, name in enumerate(names)] + [
        ("lone", 5000, None)
    ]
    expected = [("lone", 1, None, 5000, None, 1, True)]
    for version, (name, run) in enumerate(groupby(range(1000), names.__getitem__), 1):
        valid_from, *rest = run
        valid_to = rest[-1] + 1 if rest[-1] < 999 else None
        expected.append(
            ("hot", version, name, valid_from, valid_to, len(rest) + 1, not valid_to)
        )
    history_df = build_scd2_history(
        table(entries, "code string, src_order bigint, name string"), "code", ["name"]
    )
    assert_same_rows(history_df.collect(), expected)


def test_ties_share_rank_and_null_keys_form_one_group(table):
    rng = Random(5)
    scores = [-1e9, -2.5, 0.0, 0.0, 0.0, 99.99, 100.0, 100.01, 1e12]
    input_rows = [(rng.choice(["a", None]), rng.choice(scores)) for _ in range(200)]
    expected = [
        (
            key,
            score,
            1
            + sum(
                other_key == key and other_score > score
                for other_key, other_score in input_rows
            ),
        )
        for key, score in input_rows
    ]
    ranked_df = with_rank(
        table(input_rows, "manager string, score double"), ["manager"], "score"
    )
    assert_same_rows(ranked_df.collect(), expected)


def test_global_running_sum_accumulates_across_blocks(table):
    values = sorted(Random(6).sample(range(10_000), 500), reverse=True)
    expected = zip(values, range(1, 501), accumulate(values), [sum(values)] * 500)
    units_df = table([(value,) for value in sorted(values, key=str)], "units bigint")
    assert rows(with_global_running_sum(units_df, [desc("units")], "units")) == sorted(
        expected
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).selectExpr("id", "id < 90 AS hot"), ["hot"], ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert rows(top_df, "id", "place") == [(0, 1), (1, 2), (90, 1), (91, 2)]


def test_drop_temp_tables_deletes_only_materialized_temp_tables(spark, output):
    spark.range(3).write.parquet(output)
    external_df = spark.read.parquet(output)
    temp_df = materialize_temp_table(spark.range(3))
    drop_temp_tables(external_df, temp_df.filter("id > 0"))
    assert external_df.count() == temp_df.count() == 3
    drop_temp_tables(temp_df)
    assert not any(exists(spark, file) for file in temp_df.inputFiles())
