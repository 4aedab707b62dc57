"""Deterministic k-means for low-dimensional points.

MLlib's initialization depends on the input partitioning, and each restart needs its own passes over
the data. Here Spark aggregates the points into a grid of bounded size, the restarts run on those
cell aggregates on the driver, and Spark then refines the best result on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    struct,
)

# Maximum number of cells collected to the driver, regardless of input size.
GRID_CELLS = 4096

_NUM_RESTARTS = 24
# Stop when an iteration reduces the sum of squared distances by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3
# Floating-point sums depend on summation order, so round means to keep them reproducible.
_DECIMALS = 9

Centroids = list[tuple[float, ...]]


def fit_k_means(points_df: DataFrame, feature_cols: Sequence[str], k: int) -> Column:
    """Fit ``k`` centroids and return an expression for each point's zero-based cluster index.

    The input should be stored or materialized. All ``k`` clusters are used if there are at least
    ``k`` distinct points.
    """
    centroids = _init_centroids(*_aggregate_grid_cells(points_df, feature_cols), k)
    if not centroids:
        return lit(0)
    return _nearest_centroid(
        _refine_centroids(points_df, feature_cols, centroids, k), feature_cols
    )["number"]


def _aggregate_grid_cells(
    points_df: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty grid cell."""
    # Scale with asinh so that an extreme outlier does not push all other points into one cell.
    scaled = [asinh(name) for name in feature_cols]
    ranges = points_df.agg(
        *(array(F.min(value), F.max(value)) for value in scaled)
    ).first()
    num_steps = int(GRID_CELLS ** (1 / len(feature_cols))) - 1
    cell_coords = [
        floor((value - low) / (high - low) * num_steps) if low != high else lit("all")
        for value, (low, high) in zip(scaled, ranges, strict=True)
    ]
    cells_df = points_df.groupBy(*cell_coords).agg(
        _mean_vector(feature_cols).alias("mean"), count("*").alias("weight")
    )
    cells = sorted((row.mean, row.weight) for row in cells_df.collect())
    return np.array([mean for mean, _ in cells]), np.array(
        [weight for _, weight in cells]
    )


def _init_centroids(means: np.ndarray, weights: np.ndarray, k: int) -> Centroids:
    """Run weighted k-means++ on the cells with several fixed seeds and return the best centroids."""
    if len(np.unique(means, axis=0)) <= k:
        return sorted(set(map(tuple, means.tolist())))

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None, :] - centroids) ** 2).sum(axis=2)

    def fit_with_seed(seed: int) -> tuple[float, Centroids]:
        rng = np.random.default_rng(seed)
        centroids, sampling_weights = means[:0], weights
        while len(centroids) < k:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        previous_cost = float("inf")
        while (
            cost := weights @ squared_distances(centroids).min(axis=1)
        ) < previous_cost:
            assignments = (
                np.eye(k)[squared_distances(centroids).argmin(axis=1)].T * weights
            )
            cluster_weights = assignments.sum(axis=1, keepdims=True)
            centroids = np.divide(
                assignments @ means,
                cluster_weights,
                out=centroids.copy(),
                where=cluster_weights > 0,
            )
            previous_cost = cost
        return cost, sorted(map(tuple, centroids.tolist()))

    return min(map(fit_with_seed, range(_NUM_RESTARTS)))[1]


def _refine_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Run Lloyd's algorithm to convergence, splitting clusters while there are fewer than ``k``."""
    previous_cost = float("inf")
    while True:
        squared_distance = col("nearest.square")
        point = array(*feature_cols)
        clusters = (
            points_df.withColumn("nearest", _nearest_centroid(centroids, feature_cols))
            .groupBy("nearest.number")
            .agg(
                _mean_vector(feature_cols).alias("mean"),
                F.sum(squared_distance).alias("cost"),
                (F.min(point) < F.max(point)).alias("divisible"),
                F.max(struct(squared_distance, point)).alias("farthest"),
            )
            .collect()
        )
        cost = sum(cluster.cost for cluster in clusters)
        farthest_points = sorted(
            (c.farthest for c in clusters if c.divisible), reverse=True
        )
        extra_centroids = [
            tuple(coords) for _, coords in farthest_points[: k - len(clusters)]
        ]
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE) and not extra_centroids:
            break
        centroids = sorted([tuple(c.mean) for c in clusters] + extra_centroids)
        previous_cost = cost
    return centroids


def _nearest_centroid(centroids: Centroids, feature_cols: Sequence[str]) -> Column:
    """Return the nearest centroid's squared distance (``square``) and index (``number``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        squared_distance = " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(feature_cols, centroid, strict=True)
        )
        candidates.append(f"struct({squared_distance} AS square, {index} AS number)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _mean_vector(feature_cols: Sequence[str]) -> Column:
    return array(*(F.round(avg(name), _DECIMALS) for name in feature_cols))
