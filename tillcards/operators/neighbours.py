"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

Adjacent points on space-filling curves give each point a search radius guaranteed to contain enough
neighbours. The point is then joined to the grid cells within that radius, on a grid whose cell size
matches the radius. Dense regions therefore use small cells, and no neighbours are missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    sqrt,
    transform,
)

from tillcards.operators.ordering import assign_range_blocks
from tillcards.operators.picking import top_n_per_key
from tillcards.session import materialize

# More curves give tighter radii and fewer candidates to compare, without changing the result.
NUM_CURVES = 3
CURVE_KEY_BITS = 60

# A grid at level n has cells of side 2**n. The minimum level keeps cell indices exact; the maximum
# covers all points and is the fallback when no search radius is found.
MIN_GRID_LEVEL = -40
MAX_GRID_LEVEL = 200


def find_nearest_neighbours(
    points_df: DataFrame, dimensions: int, count: int
) -> DataFrame:
    """Return each point's `count` nearest neighbours as `id, place, neighbour, distance`.

    Distances are Euclidean, self-matches are excluded, and ties are broken by lowest ID.

    Args:
        points_df: Points with a unique `id` and a `position` of finite doubles. Performs best with
            unit-scale coordinates. The cost rises steeply beyond five or six dimensions.
    """
    points_df = materialize(
        _with_search_radius(materialize(points_df), dimensions, count)
    )
    levels = [level for (level,) in points_df.select("level").distinct().collect()]

    # Among points at the same position, only the lowest IDs can be nearest neighbours.
    eligible_df = top_n_per_key(
        points_df.select("id", "position"), ["position"], ["id"], count + 1
    )
    candidates_df = eligible_df.select(
        col("id").alias("neighbour"),
        col("position").alias("there"),
        explode(lit(levels).cast("array<bigint>")).alias("level"),
    )
    # Rows are small but expensive to process, so Spark would otherwise use too few partitions.
    probes_df = points_df.repartition(
        points_df.sparkSession.sparkContext.defaultParallelism, "id"
    )
    # Pad the radius so rounding errors cannot drop a neighbour on a cell boundary.
    padded_radius = col("radius") * (1 + 1e-9)
    cell_cols = [f"cell_{axis}" for axis in range(dimensions)]
    for axis, cell_col in enumerate(cell_cols):
        coord = col("position")[axis]
        cell_range = sequence(
            _grid_cell_index(coord - padded_radius),
            _grid_cell_index(coord + padded_radius),
        )
        probes_df = probes_df.withColumn(cell_col, explode(cell_range))
        candidates_df = candidates_df.withColumn(
            cell_col, _grid_cell_index(col("there")[axis])
        )

    within_radius_df = (
        probes_df.join(candidates_df, ["level", *cell_cols])
        .withColumn(
            "distance", _euclidean_distance(col("position"), col("there"), dimensions)
        )
        .filter("id != neighbour AND distance <= radius")
        .select("id", "neighbour", "distance")
    )
    nearest_df = top_n_per_key(
        within_radius_df, ["id"], ["distance", "neighbour"], count
    )
    return nearest_df.select("id", "place", "neighbour", "distance")


def _with_search_radius(points_df: DataFrame, dimensions: int, count: int) -> DataFrame:
    """Add a `radius` containing at least `count` other points, and the matching grid `level`."""
    curve_points_df = points_df.withColumn(
        "curve", explode(lit(list(range(NUM_CURVES))))
    )
    order_by = ["along", "position", "id"]
    blocks_df = assign_range_blocks(
        _with_z_order_key(curve_points_df, dimensions), ["curve", *order_by]
    )
    neighbour_window = (
        Window.partitionBy("curve", "block")
        .orderBy(*order_by)
        .rowsBetween(-count, count)
    )
    distances = transform(
        "nearby", lambda other: _euclidean_distance(col("position"), other, dimensions)
    )
    # Index 0 of the sorted distances is the point's distance to itself.
    radius = F.min(get(sort_array(distances), count))
    max_abs_coord = array_max(transform("position", lambda value: F.abs(value)))
    min_level = ceil(log2(max_abs_coord + 1)) + MIN_GRID_LEVEL
    return (
        blocks_df.withColumn("nearby", collect_list("position").over(neighbour_window))
        .groupBy("id", "position")
        .agg(coalesce(radius, lit(2.0**MAX_GRID_LEVEL)).alias("radius"))
        .withColumn("level", greatest(ceil(log2("radius")), min_level))
    )


def _with_z_order_key(points_df: DataFrame, dimensions: int) -> DataFrame:
    """Add each point's Z-order key as `along`.

    Coordinates are mapped into half the unit interval, then shifted by a per-`curve` offset within
    the other half, so points separated by a discontinuity on one curve are close on another.
    """
    bits_per_axis = CURVE_KEY_BITS // dimensions
    quantized_cols = {
        f"step_{axis}": expr(
            f"floor((atan(position[{axis}]) / pi() + 0.5 + curve / {NUM_CURVES}) * {2 ** (bits_per_axis - 1)})"
        )
        for axis in range(dimensions)
    }
    interleave_sql = " | ".join(
        f"shiftleft(shiftright({column}, {bit}) & 1, {bit * dimensions + axis})"
        for axis, column in enumerate(quantized_cols)
        for bit in range(bits_per_axis)
    )
    return (
        points_df.withColumns(quantized_cols)
        .withColumn("along", expr(interleave_sql))
        .drop(*quantized_cols)
    )


def _grid_cell_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2.0, "level"))


def _euclidean_distance(left: Column, right: Column, dimensions: int) -> Column:
    return sqrt(sum(F.pow(left[axis] - right[axis], 2) for axis in range(dimensions)))
