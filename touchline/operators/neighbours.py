"""Exact k-nearest-neighbour search for low-dimensional points.

Points with identical coordinates are grouped into one *site* and searched once. Grids of doubling
cell size give each site a search radius guaranteed to contain enough neighbours, and the site then
probes only the cells of about that size that intersect the radius. Dense regions use small cells
and outliers use large ones, so comparisons grow linearly with the site count, not quadratically.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from touchline.operators.joins import lookup_join
from touchline.scratch import materialize_and_measure

# Pads the search radius to absorb floating-point error in distance calculations.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    points_df: DataFrame,
    key_col: str,
    axes: Sequence[str],
    k: int,
    resolution: float = 2**-10,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, or all other points if there are fewer.

    The result has the key, ``neighbour_rank``, ``neighbour_id`` and the Euclidean ``distance``.
    Ties are broken by the smaller key.

    Args:
        points_df: Stored or materialized rows with unique keys and finite coordinates.
        resolution: Minimum cell size. It only affects performance; few sites should be this close.
    """
    # Each point counts as its own neighbour until the final filter, so search for one extra.
    num_neighbours = k + 1
    site_points_df = _first(
        points_df.select(key_col, *axes), axes, [key_col], num_neighbours
    )
    sites_df, site_metrics = materialize_and_measure(
        site_points_df.groupBy(*axes).agg(collect_list(key_col).alias("occupants")),
        reach=F.max(_euclidean_norm([col(axis) for axis in axes])),
    )
    diameter = 2 * (site_metrics["reach"] or 0) + resolution
    levels = range(
        math.floor(math.log2(resolution)), math.ceil(math.log2(diameter)) + 1
    )

    radii_df, radius_metrics = materialize_and_measure(
        _compute_search_radii(sites_df, axes, levels, num_neighbours, diameter),
        levels=collect_set("level"),
    )
    site_pairs_df = _find_sites_within_radius(
        radii_df, sites_df, axes, radius_metrics["levels"]
    )
    candidates_df = site_pairs_df.select(
        *axes, "distance", explode("occupants").alias("neighbour_id")
    )
    nearest_df = (
        _first(candidates_df, axes, ["distance", "neighbour_id"], num_neighbours)
        .groupBy(*axes)
        .agg(
            sort_array(collect_list(struct("distance", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x.neighbour_id != col(key_col)), 1, k
    )
    return (
        lookup_join(points_df, nearest_df, axes, "inner")
        .select(key_col, posexplode(neighbours))
        .select(
            key_col,
            (col("pos") + 1).alias("neighbour_rank"),
            "col.neighbour_id",
            "col.distance",
        )
    )


def _compute_search_radii(
    sites_df: DataFrame,
    axes: Sequence[str],
    levels: Sequence[int],
    min_points: int,
    diameter: float,
) -> DataFrame:
    """Compute each site's search radius and the grid level to probe.

    For each of the site's cells with at least ``min_points`` points, take the distance to the
    farthest corner of those points' bounding box. The radius is the smallest such distance, or
    ``diameter`` if no cell qualifies.
    """
    cell_keys = ["level", *(f"cell_{axis}" for axis in axes)]
    site_cells_df = _assign_grid_cells(sites_df, axes, levels)
    dense_cells_df = (
        site_cells_df.groupBy(*cell_keys)
        .agg(
            F.sum(size("occupants")).alias("population"),
            *(F.min(axis).alias(f"min_{axis}") for axis in axes),
            *(F.max(axis).alias(f"max_{axis}") for axis in axes),
        )
        .filter(col("population") >= min_points)
    )
    corner_distance = _euclidean_norm(
        [expr(f"greatest({a} - min_{a}, max_{a} - {a})") for a in axes]
    )
    radius = coalesce(F.min(corner_distance), lit(diameter)) * _RADIUS_TOLERANCE_FACTOR
    level = greatest(floor(log2("radius")).cast("int"), lit(levels[0]))
    return (
        lookup_join(site_cells_df, dense_cells_df.hint("merge"), cell_keys)
        .groupBy(*axes)
        .agg(radius.alias("radius"))
        .withColumn("level", level)
    )


def _find_sites_within_radius(
    radii_df: DataFrame, sites_df: DataFrame, axes: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Join each site to the ``occupants`` and ``distance`` of every site within its radius."""
    probes_df = radii_df
    for axis in axes:
        lower = col(axis) - col("radius")
        upper = col(axis) + col("radius")
        probes_df = probes_df.withColumn(
            f"cell_{axis}", explode(sequence(_cell_index(lower), _cell_index(upper)))
        )
    other_sites_df = _assign_grid_cells(sites_df, axes, levels).withColumnsRenamed(
        {a: f"other_{a}" for a in axes}
    )
    return (
        probes_df.join(
            other_sites_df.hint("merge"), ["level", *(f"cell_{axis}" for axis in axes)]
        )
        .withColumn(
            "distance", _euclidean_norm([col(a) - col(f"other_{a}") for a in axes])
        )
        .filter("distance <= radius")
    )


def _assign_grid_cells(
    sites_df: DataFrame, axes: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Return one row per site and grid level, with the site's cell indices at that level.

    Spark underestimates the size of the result, so joins on it use a merge hint to avoid a
    broadcast.
    """
    exploded_df = sites_df.withColumn(
        "level", explode(lit(list(levels)).cast("array<int>"))
    )
    return exploded_df.withColumns(
        {f"cell_{axis}": _cell_index(col(axis)) for axis in axes}
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2.0, "level"))


def _euclidean_norm(offsets: Sequence[Column]) -> Column:
    return sqrt(sum(offset * offset for offset in offsets))


def _first(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")
