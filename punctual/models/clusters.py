"""K-means clustering of routes into reliability profiles based on their delays.

K-means is implemented with DataFrame aggregations because MLlib's initialisation depends on the
input partitioning and its clusters can end up empty.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.flights import filter_not_null, is_late
from punctual.functions.numbers import is_finite
from punctual.schemas import ROUTE
from punctual.session import checkpoint_df

FEATURES = ("avg_departure_delay", "avg_arrival_delay", "late_share")

_AXES = [f"z{axis}" for axis in range(len(FEATURES))]
# Grid cells per standard deviation near the mean. Cells widen in the tails to limit their number.
_GRID_STEPS = 4
_STARTS = 20
_STEPS_PER_START = 15
# Convergence tolerance: stop when an iteration reduces the cost by less than this fraction.
_MIN_GAIN = 0.002

type Centres = list[list[float]]


def route_clusters(
    flights: DataFrame, num_clusters: int = 4, min_flights: int = 10
) -> DataFrame:
    """Return each route with its features and cluster_no, numbered from 1 by ascending late share."""
    routes = checkpoint_df(
        filter_not_null(flights, *ROUTE)
        .filter(is_finite(F.col("dep_delay")) & is_finite(F.col("arr_delay")))
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("flights"),
            F.avg("dep_delay").alias("avg_departure_delay"),
            F.avg("arr_delay").alias("avg_arrival_delay"),
            (F.count_if(is_late("arr_delay")) / F.count("*")).alias("late_share"),
        )
        .filter(F.col("flights") >= min_flights)
    )
    points = _standardise_features(routes)
    centres = _k_means(points, _init_centres_from_grid(points, num_clusters))
    # Fall back to distinct data points, which never leave a cluster empty however close they are.
    centres = centres or _k_means(points, _distinct_points(points, num_clusters))
    cluster_no = _nearest_centre(centres) if centres else F.lit(1)
    return points.select(*routes.columns, cluster_no.alias("cluster_no"))


def _standardise_features(routes: DataFrame) -> DataFrame:
    """Add a z-score column for each feature. A constant feature becomes 0."""
    moments = routes.selectExpr(
        *[
            f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in FEATURES
        ]
    ).first()
    return routes.withColumns(
        {
            axis: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for axis, name, (mean, stddev) in zip(_AXES, FEATURES, moments, strict=True)
        }
    )


def _k_means(points: DataFrame, centres: Centres) -> Centres:
    """Run Lloyd's algorithm until convergence, with one pass over the points per iteration.

    Return the centres ordered by their clusters' late share, or an empty list if the initial
    centres leave a cluster empty.
    """
    total_variance = " + ".join(f"var_pop({axis})" for axis in _AXES)
    aggregates = F.expr(f"count(*) * ({total_variance}) AS cost"), F.array(
        *map(F.avg, _AXES)
    ).alias("mean")
    best_centres, best_cost = [], float("inf")
    while centres:
        clusters = (
            points.groupBy(_nearest_centre(centres).alias("number"))
            .agg(*aggregates)
            .collect()
        )
        if len(clusters) < len(centres):
            break
        clusters.sort(key=lambda cluster: cluster.mean[::-1])
        best_centres = [centres[cluster.number - 1] for cluster in clusters]
        cost = sum(cluster.cost for cluster in clusters)
        if not cost < best_cost * (1 - _MIN_GAIN):
            break
        centres, best_cost = [cluster.mean for cluster in clusters], cost
    return best_centres


def _nearest_centre(centres: Centres) -> Column:
    """Return the 1-based index of the centre closest to each point."""
    squared_distances = [
        " + ".join(
            f"pow({axis} - double('{coord!r}'), 2)"
            for axis, coord in zip(_AXES, centre)
        )
        for centre in centres
    ]
    distances = f"array({', '.join(squared_distances)})"
    return F.expr(f"int(array_position({distances}, array_min({distances})))")


def _distinct_points(points: DataFrame, k: int) -> Centres:
    return [
        list(point) for point in points.select(_AXES).distinct().orderBy(_AXES).take(k)
    ]


def _init_centres_from_grid(points: DataFrame, k: int) -> Centres:
    """Pick initial centres from the best of several trials on a coarse grid's weighted cells."""
    grid = [F.floor(F.asinh(axis) * _GRID_STEPS) for axis in _AXES]
    cells = sorted(
        points.groupBy(*grid).agg(F.count("*"), F.array(*map(F.avg, _AXES))).collect()
    )
    if len(cells) < k:
        return []
    weights, means = (np.array([cell[field] for cell in cells]) for field in (-2, -1))
    rng = np.random.default_rng(0)
    return min(_run_k_means_trial(means, weights, k, rng) for _ in range(_STARTS))[1]


def _run_k_means_trial(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centres]:
    """Run weighted k-means++ once on the grid cells and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(cells[:, None] - centres).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(cells[seed_indices]).min(axis=1)
    centres = cells[seed_indices]
    for _ in range(_STEPS_PER_START):
        assignments = squared_distances(centres).argmin(axis=1)
        for cluster in np.unique(assignments):
            centres[cluster] = np.average(
                cells, axis=0, weights=weights * (assignments == cluster)
            )
    return float(weights @ squared_distances(centres).min(axis=1)), centres.tolist()
