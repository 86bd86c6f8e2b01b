"""Partition shingle sets into cells (blocks of near-duplicates) and find similarity links.

Each cell pair is verified by matrix multiplication, producing one row per set rather than per link.
A family of likely duplicates that spans several cells would require comparing every cell pair. To
avoid this, its members are first compared with the family's majority tokens. Sets with enough
overlap are provably linked. They are marked central, and their cells are never compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from tillcards.llm.words import (
    unique_counts,
    iter_utf8,
    find_in_sorted,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_utf8_buffer,
)
from tillcards.operators.joins import BroadcastHint, make_broadcast_hint, join_summary
from tillcards.session import drop_temp_tables, materialize_temp_table

# Approximate cell capacity in shingles and in sets; whichever is reached first applies.
SHINGLES_PER_CELL = 1 << 17
CELL_SETS = 512
TOKENS_PER_MATMUL = 4096

# Upper bound on the bytes per set in any numeric table joined here.
BYTES_PER_SET = 256

LINKS_SCHEMA = "shape long, root long, reached long, reaches_own boolean"


def pack_cells(
    sets: DataFrame, shared_tokens: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Pack one set per shape, representing `weight` rows, into size-bounded cells by family.

    A family's `central` cells together represent `total` rows. With `count_links`, all central sets
    of a family are pairwise linked. Otherwise, sets linked only to the member with the most slack
    are also central, which is enough to determine their connected component.
    """
    broadcast_hint = make_broadcast_hint(sets, BYTES_PER_SET)
    shapes = materialize_temp_table(_assign_families(sets, broadcast_hint))
    large_families = _compute_group_sizes(shapes, ["family"]).filter("parts > 1")
    if large_families.isEmpty():
        shapes = shapes.withColumn("central", lit(False))
    else:
        members = join_summary(
            shapes, broadcast_hint(large_families), ["family"]
        ).select("set_id", "family", "parts")
        central_flags = _flag_central_shapes(
            shared_tokens.join(broadcast_hint(members), "set_id"),
            threshold,
            count_links,
            broadcast_hint,
        )
        shapes = materialize_temp_table(
            shapes.join(broadcast_hint(central_flags), "shape", "left").fillna(
                False, ["central"]
            )
        )

    # Sets with `leads` false go into separate cells, which need not be compared with each other.
    group_cols = ["family", "central", "leads"]
    shapes = shapes.withColumn("leads", expr("leads OR central"))
    assignments = join_summary(
        shapes, broadcast_hint(_compute_group_sizes(shapes, group_cols)), group_cols
    ).withColumn("part", _part_id())
    return (
        shared_tokens.select("set_id", "prefix", "tokens")
        .join(broadcast_hint(assignments), "set_id")
        .groupBy(*group_cols, "part", "smallest", "largest", "total")
        .agg(
            collect_list(struct("prefix", "size", "weight")).alias("prefixes"),
            collect_list(struct("shape", "size", "weight", "tokens")).alias("sets"),
        )
        .withColumn("cell", xxhash64(*group_cols, "part"))
    )


def verified_links(
    candidates: DataFrame, cells: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per linked `shape` in each central cell and candidate pair `cell, other`.

    `reached` counts the rows the shape links to, including its own if `reaches_own` is true. Shapes
    connected by those links share a `root`.
    """
    other_cells = cells.selectExpr("cell AS partner", "sets AS other_sets")
    return (
        candidates.join(cells.select("cell", "sets"), "cell")
        .join(other_cells, expr("other = partner AND other != cell"), "left")
        .select("sets", "other_sets")
        .mapInArrow(partial(_verify_candidates, threshold), LINKS_SCHEMA)
        .union(
            cells.filter("central").selectExpr(
                "explode(sets.shape)", "family", "total", "true"
            )
        )
    )


def _assign_families(sets: DataFrame, broadcast_hint: BroadcastHint) -> DataFrame:
    """Return one row per shape with a `family` blocking key that near-duplicates tend to share.

    An edit may have removed a leading token, so the key is not always the shape's own first
    `typical` token. It is the most common first token among sets whose `typical` includes that one.
    """
    sets_with_shape = sets.filter(isnotnull("shape")).withColumn(
        "first", get("typical", 0)
    )
    shapes = sets_with_shape.groupBy(
        "shape", "size", "leads", col("first").alias("token")
    ).agg(expr("min(set_id) AS set_id"), expr("sum(copies) AS weight"))
    families = (
        sets_with_shape.select("first", explode("typical").alias("token"))
        .groupBy("token", "first")
        .count()
        .groupBy("token")
        .agg(max_by("first", struct("count", "first")).alias("family"))
    )
    return join_summary(shapes, broadcast_hint(families), ["token"]).drop("token")


def _compute_group_sizes(shapes: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's cell count (`parts`), min and max set size, and `total` row count."""
    cell_fraction = greatest(col("size") / SHINGLES_PER_CELL, lit(1 / CELL_SETS))
    return shapes.groupBy(group_cols).agg(
        ceil(F.sum(cell_fraction)).alias("parts"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.sum("weight").alias("total"),
    )


def _part_id() -> Column:
    return pmod("shape", "parts")


def _flag_central_shapes(
    members: DataFrame,
    threshold: Fraction,
    count_links: bool,
    broadcast_hint: BroadcastHint,
) -> DataFrame:
    """Compute the `central` flag for each `shape` in the given large families.

    Two sets containing `a` and `b` of a core's `c` tokens share at least `a + b - c` tokens. This
    bound's margin over the threshold is a sum of one term per set, its `slack`. The bound holds for
    any core, so the core is simply the majority tokens of the family's first partition.
    """

    @arrow_udf("binary")
    def find_majority_tokens(partitions: pa.Array) -> pa.Array:
        cores = []
        for partition in partitions:
            tokens, counts = unique_counts(
                _unpack_tokens(to_utf8_buffer(partition.values)[0])
            )
            cores.append(tokens[2 * counts > len(partition)].tobytes())
        return pa.array(cores, pa.binary())

    @arrow_udf("long")
    def count_common_tokens(sets: pa.Array, cores: pa.Array) -> pa.Array:
        pairs = zip(
            map(_unpack_tokens, iter_utf8(sets)), map(_unpack_tokens, iter_utf8(cores))
        )
        return pa.array(
            [np.count_nonzero(find_in_sorted(*pair) >= 0) for pair in pairs], pa.int64()
        )

    members = materialize_temp_table(
        members.select("family", "parts", "shape", "size", "tokens")
    )
    first_partitions = members.filter(_part_id() == 0).groupBy("family")
    cores = materialize_temp_table(
        first_partitions.agg(find_majority_tokens(collect_list("tokens")).alias("core"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    overlap_term = 2 * count_common_tokens("tokens", "core") - expr(
        "length(core) DIV 8"
    )
    slack = (
        (numerator + denominator) * overlap_term - 2 * numerator * col("size")
    ).alias("slack")
    slack_df = materialize_temp_table(
        members.join(cores, "family").select("family", "shape", slack)
    )
    drop_temp_tables(members, cores)
    max_slack_df = slack_df.groupBy("family").agg(F.max("slack").alias("best"))
    is_central = col("slack") + col("slack" if count_links else "best") >= 0
    return join_summary(slack_df, broadcast_hint(max_slack_df), ["family"]).select(
        "shape", is_central.alias("central")
    )


def _unpack_tokens(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


class _Cell:
    """Inverted index of a cell: sorted `tokens`, with each one's set index in `holders`."""

    def __init__(self, sets: pa.ListScalar) -> None:
        shapes, sizes, weights, tokens = sets.values.flatten()
        self.shapes, self.sizes, self.weights = map(
            np.asarray, (shapes, sizes, weights)
        )
        packed, offsets = to_utf8_buffer(tokens)
        order = np.argsort(_unpack_tokens(packed), kind="stable")
        self.tokens = _unpack_tokens(packed)[order]
        self.holders = lengths_to_segment_ids(np.diff(offsets) // self.tokens.itemsize)[
            order
        ]
        self.runs = run_offsets(self.tokens)

    def overlaps(self, other: _Cell) -> np.ndarray:
        """Return the pairwise intersection sizes between this cell's sets and those of `other`."""
        other_indices = find_in_sorted(
            self.tokens[self.runs[:-1]], other.tokens[other.runs[:-1]]
        )
        common_indices = np.flatnonzero(other_indices >= 0)
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(common_indices), TOKENS_PER_MATMUL):
            chunk = common_indices[start : start + TOKENS_PER_MATMUL]
            counts += (
                self._incidence(chunk).T @ other._incidence(other_indices[chunk])
            ).astype(np.int64)
        return counts

    def _incidence(self, run_ids: np.ndarray) -> np.ndarray:
        """Build the binary token-by-set incidence matrix for the selected distinct tokens."""
        matrix = np.zeros((len(run_ids), len(self.sizes)), np.float32)
        starts = self.runs[run_ids]
        lengths = self.runs[run_ids + 1] - self.runs[run_ids]
        matrix[
            lengths_to_segment_ids(lengths),
            self.holders[concat_ranges(starts, lengths)],
        ] = 1
        return matrix


def _verify_candidates(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the links within each row's cell, or between its cells if the row has two."""
    for batch in batches:
        rows = (
            [_Cell(sets) for sets in row if sets.is_valid]
            for row in zip(*batch.columns)
        )
        links = [_find_links(threshold, *cells) for cells in rows]
        if links:
            columns = [*map(np.concatenate, zip(*links))]
            yield pa.record_batch(
                columns, names=["shape", "root", "reached", "reaches_own"]
            )


def _find_links(threshold: Fraction, *cells: _Cell) -> list[np.ndarray]:
    left, right = cells[0], cells[-1]
    overlaps = left.overlaps(right)
    union_sizes = left.sizes[:, None] + right.sizes - overlaps
    adjacency = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    if right is not left:
        zero_blocks = [np.zeros((count, count), bool) for count in adjacency.shape]
        adjacency = np.block(
            [[zero_blocks[0], adjacency], [adjacency.T, zero_blocks[1]]]
        )
    shapes = np.concatenate([cell.shapes for cell in cells])
    linked_row_counts = adjacency @ np.concatenate([cell.weights for cell in cells])
    columns = (
        shapes,
        shapes[_find_component_roots(adjacency)],
        linked_row_counts,
        adjacency.diagonal(),
    )
    return [column[linked_row_counts > 0] for column in columns]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest vertex in each vertex's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for vertex in range(len(adjacency)):
        frontier = [vertex] if roots[vertex] < 0 else []
        while len(frontier):
            roots[frontier] = vertex
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
