"""K-means clustering for low-dimensional points with bounded feature values."""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    get,
    lit,
)

from intake_analytics.functions.draws import DEFAULT_SEED

MAX_GRID_CELLS = 100_000
_RESTARTS = 20
_ITERATIONS_PER_RESTART = 30


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    cell_width: float,
    tolerance: float,
) -> DataFrame:
    """Assign each point to its nearest centroid, adding ``segment`` and ``center`` columns.

    Lloyd's algorithm runs over all points until every centroid is within ``tolerance`` of its
    cluster mean. Centroids are initialized from the best of many restarts on a grid histogram,
    which takes one pass over the data where restarting on the raw points would take hundreds. Cells
    start at ``cell_width`` and double in width until at most ``MAX_GRID_CELLS`` are non-empty.
    """
    cells, counts = _build_grid_histogram(points, feature_cols, cell_width)
    centroids = (
        _init_centroids(cells, counts, k)
        if len(cells)
        else np.zeros((1, len(feature_cols)))
    )
    while True:
        cluster_id = _nearest_centroid_index(feature_cols, centroids)
        means, _ = _group_means(points, feature_cols, [cluster_id])
        if len(means) == 0 or _has_converged(centroids, means, tolerance):
            centroid = get(lit(centroids.tolist()), "segment")
            return points.withColumn("segment", cluster_id).withColumn(
                "center", centroid
            )
        centroids = means


def _has_converged(centroids: np.ndarray, means: np.ndarray, tolerance: float) -> bool:
    return (
        len(means) == len(centroids)
        and np.linalg.norm(means - centroids, axis=1).max() <= tolerance
    )


def _build_grid_histogram(
    points: DataFrame, feature_cols: Sequence[str], width: float
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = _group_means(
        points, feature_cols, [floor(col(name) / width) for name in feature_cols]
    )
    return (
        (cells, counts)
        if len(cells) <= MAX_GRID_CELLS
        else _build_grid_histogram(points, feature_cols, 2 * width)
    )


def _group_means(
    points: DataFrame, feature_cols: Sequence[str], group_cols: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the mean and row count of up to ``MAX_GRID_CELLS`` + 1 groups, sorted by key."""
    summary = points.groupBy(array(*group_cols).alias("group")).agg(
        array(*(avg(name) for name in feature_cols)).alias("mean"),
        count("*").alias("size"),
    )
    rows = sorted(summary.take(MAX_GRID_CELLS + 1))
    return np.array([row.mean for row in rows]), np.array([row.size for row in rows])


def _nearest_centroid_index(
    feature_cols: Sequence[str], centroids: np.ndarray
) -> Column:
    distances = array(
        *(
            reduce(
                add,
                (
                    (col(name) - coord) ** 2
                    for name, coord in zip(feature_cols, centroid)
                ),
            )
            for centroid in centroids.tolist()
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(cells: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted, lowest-inertia centroids from weighted k-means++ restarts on the grid."""
    rng = np.random.default_rng(DEFAULT_SEED)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_trial() -> np.ndarray:
        centroids, sampling_weights = cells[:0], counts
        while len(centroids) < min(k, len(cells)):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = counts * squared_distances(centroids).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * counts
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    trials = [run_trial() for _ in range(_RESTARTS)]
    best_centroids = min(
        trials, key=lambda centroids: counts @ squared_distances(centroids).min(axis=1)
    )
    return np.array(sorted(best_centroids.tolist()))
