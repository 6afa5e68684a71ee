"""Low-dimensional k-means that runs its restarts on a single grid summary of the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifiers,
)
from stratafill.models.design import collect_summary
from stratafill.operators.joins import with_scalars
from stratafill.session import materialize

_GRID_CELLS = 32_768
_RESTARTS = 30
_MAX_ITERATIONS = 300


def cluster(
    df: DataFrame, cols: Sequence[str], k: int, seed: int = 42, tolerance: float = 1e-3
) -> DataFrame:
    """Add a zero-based ``cluster_id`` by running k-means on ``cols``, which must have no missing values.

    Spark aggregates the points into a fixed grid, and the restarts run on that grid on the driver. The best result
    is refined with Lloyd's algorithm on all points, one pass per iteration, until no centroid moves by more than
    ``tolerance`` and no cluster is empty, provided there are enough distinct points.
    """
    points_df = materialize(df)
    columns = quote_identifiers(cols)
    cells, weights = _summarize_grid(points_df, columns)
    if not len(cells):
        return with_sql_columns(points_df, cluster_id="0")
    rng = np.random.default_rng(seed)
    trials = [
        _run_lloyd(cells, weights, _init_kmeans_plus_plus(cells, weights, k, rng))
        for _ in range(_RESTARTS)
    ]
    centroids = min(
        trials, key=lambda trial: weights @ _squared_distances(cells, trial).min(axis=1)
    )
    centroids = centroids[np.lexsort(centroids.T[::-1])]
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_clusters(points_df, columns, centroids)
        new_centroids, reseeded = _update_centroids(assigned_df, columns, centroids)
        if (
            not reseeded
            and np.linalg.norm(new_centroids - centroids, axis=1).max() <= tolerance
        ):
            return assigned_df.drop("_distance")
        centroids = new_centroids
    raise ArithmeticError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")


def _summarize_grid(
    points_df: DataFrame, columns: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Bin the points into a grid over their range and return the mean and count of each non-empty cell."""
    steps = max(1, int(_GRID_CELLS ** (1 / len(columns))) - 1)
    bounds = ", ".join(f"array(min({column}), max({column}))" for column in columns)
    bin_exprs = [
        f"floor({steps} * try_divide({column} - _ends[{index}][0], _ends[{index}][1] - _ends[{index}][0]))"
        for index, column in enumerate(columns)
    ]
    binned_df = with_sql_columns(
        with_scalars(points_df, points_df.selectExpr(f"array({bounds}) AS _ends")),
        _cell=f"array({', '.join(bin_exprs)})",
    )
    summary_df = aggregate(
        binned_df, "_cell", centre=_mean_point(columns), n="count(*)"
    ).drop("_cell")
    cells = sorted(collect_summary(summary_df, "grid cells"))
    return np.array([cell.centre for cell in cells]), np.array(
        [cell.n for cell in cells], dtype=float
    )


def _mean_point(columns: list[str]) -> str:
    return f"array({', '.join(f'avg({column})' for column in columns)})"


def _assign_clusters(
    points_df: DataFrame, columns: list[str], centroids: np.ndarray
) -> DataFrame:
    distance_exprs = [
        " + ".join(
            f"pow({column} - {literal(coord)}, 2)"
            for column, coord in zip(columns, centroid)
        )
        for centroid in centroids
    ]
    distances_df = with_sql_columns(
        points_df, _distances=f"array({', '.join(distance_exprs)})"
    )
    assigned_df = with_sql_columns(
        distances_df,
        _distance="array_min(_distances)",
        cluster_id="int(array_position(_distances, array_min(_distances))) - 1",
    )
    return assigned_df.drop("_distances")


def _update_centroids(
    assigned_df: DataFrame, columns: list[str], centroids: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Recompute each centroid as the mean of its points, and report whether any empty cluster was reseeded.

    An empty cluster is reseeded with the farthest point of a cluster that has more than one distinct point.
    """
    clusters_df = aggregate(
        assigned_df,
        "cluster_id",
        centre=_mean_point(columns),
        is_mixed=" OR ".join(f"min({column}) < max({column})" for column in columns),
        outermost=f"max(array(_distance, {', '.join(columns)}))",
    )
    cluster_stats = collect_summary(clusters_df, "clusters")
    new_centroids = centroids.copy()
    for row in cluster_stats:
        new_centroids[row.cluster_id] = row.centre
    empty_cluster_ids = sorted(
        set(range(len(centroids))) - {row.cluster_id for row in cluster_stats}
    )
    farthest_points = sorted(
        (row.outermost for row in cluster_stats if row.is_mixed), reverse=True
    )
    for cluster_id, (_, *point) in zip(empty_cluster_ids, farthest_points):
        new_centroids[cluster_id] = point
    return new_centroids, bool(empty_cluster_ids and farthest_points)


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            if sampling_weights.any()
            else 0
        )
        sampling_weights = weights * _squared_distances(cells, cells[seed_indices]).min(
            axis=1
        )
    return cells[seed_indices]


def _run_lloyd(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    labels = None
    for _ in range(_MAX_ITERATIONS):
        new_labels = _squared_distances(cells, centroids).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        for label in np.unique(labels):
            centroids[label] = np.average(
                cells[labels == label], axis=0, weights=weights[labels == label]
            )
    return centroids
