"""Cluster countries into climate zones with k-means.

MLlib's k-means samples its initial centroids per partition, so its results depend on the file layout. This
module initialises them from a fixed-size histogram of the profiles, which is independent of partitioning.
They start close enough that Lloyd's algorithm converges in a few iterations of one aggregation each.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    sqrt,
    stddev_pop,
)

from skyledger.functions.numbers import clamp, midpoint_temperature
from skyledger.operators.weather import nullify_non_finite
from skyledger.runtime.scratch import materialize

PROFILE_FEATURES = ("temperature", "rain", "sunshine")

# The histogram has three bins per standard deviation, for z-scores from -4 to 4: at most 25^3 bins.
_BINS_PER_STDDEV = 3
_MAX_Z_SCORE = 4
_NUM_RESTARTS = 8
_ITERATIONS_PER_RESTART = 40
# Standard deviations and squared distances this small are floating-point error.
_STDDEV_EPSILON = 1e-9
_SQUARED_DISTANCE_EPSILON = 1e-20

Centroid = tuple[float, ...]


def climate_zones(
    weather: DataFrame, num_zones: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return each country's ``zone``, numbered from cold to warm, and its ``distance`` from the centroid.

    Iterates until the fraction of countries closer to another zone's centroid is at most ``tolerance``.
    """
    profiles = _standardised_profiles(weather)
    centroids = _init_centroids(profiles, num_zones)
    if not centroids:
        return profiles.select(
            "country_name", lit(0).alias("zone"), lit(0.0).alias("distance")
        )
    prev_centroids = None
    while True:
        if not prev_centroids:
            centroids = _add_farthest_centroids(profiles, centroids, num_zones)
        moved = (
            _nearest_centroid(prev_centroids) != _nearest_centroid(centroids)
            if prev_centroids
            else lit(True)
        )
        clusters = _groups(
            profiles, _nearest_centroid(centroids), count_if(moved).alias("moved")
        )
        if prev_centroids and sum(c.moved for c in clusters) <= tolerance * sum(
            c.size for c in clusters
        ):
            return _assign_zones(profiles, prev_centroids, centroids)
        # An empty cluster is reinitialised, so the next iteration must skip the convergence check.
        prev_centroids = centroids if len(clusters) == len(centroids) else None
        centroids = [tuple(cluster.mean) for cluster in clusters]


def _standardised_profiles(weather: DataFrame) -> DataFrame:
    readings = (midpoint_temperature(), "precipitation_mm", "sunshine_hours")
    profiles = materialize(
        nullify_non_finite(weather)
        .groupBy("country_name")
        .agg(
            *(
                avg(reading).alias(name)
                for name, reading in zip(PROFILE_FEATURES, readings)
            )
        )
        .dropna()
    )
    feature_stats = profiles.agg(
        *(array(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    return profiles.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if stddev and stddev > _STDDEV_EPSILON
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats)
        }
    )


def _groups(profiles: DataFrame, key: Column, *aggregates: Column) -> list:
    """Collect the ``size`` and ``mean`` of the profiles per zone or histogram bin, sorted by ``key``."""
    mean = array(*map(avg, PROFILE_FEATURES)).alias("mean")
    return sorted(
        profiles.groupBy(key.alias("key"))
        .agg(count("*").alias("size"), mean, *aggregates)
        .collect()
    )


def _init_centroids(profiles: DataFrame, num_zones: int) -> list[Centroid]:
    """Return the centroids of the best of several weighted k-means++ runs on the histogram."""
    z_scores = [
        clamp(col(name), -_MAX_Z_SCORE, _MAX_Z_SCORE) for name in PROFILE_FEATURES
    ]
    bins = _groups(
        profiles, array(*(floor(z_score * _BINS_PER_STDDEV) for z_score in z_scores))
    )
    if len(bins) <= num_zones:
        return [tuple(b.mean) for b in bins]
    points = np.array([b.mean for b in bins])
    weights = np.array([b.size for b in bins])
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centroids).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(num_zones):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            labels = squared_distances(centroids).argmin(axis=1)
            for zone in np.unique(labels):
                centroids[zone] = np.average(
                    points, axis=0, weights=weights * (labels == zone)
                )
        return centroids

    results = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    return list(
        map(
            tuple,
            min(
                results,
                key=lambda result: weights @ squared_distances(result).min(axis=1),
            ).tolist(),
        )
    )


def _add_farthest_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_zones: int
) -> list[Centroid]:
    """Add the profile farthest from all centroids until there are ``num_zones`` or no distinct profile remains."""
    while len(centroids) < num_zones:
        distance = array_min(_squared_distances(centroids))
        farthest = (
            profiles.filter(distance > _SQUARED_DISTANCE_EPSILON)
            .orderBy(distance.desc(), "country_name")
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest[name] for name in PROFILE_FEATURES)]
    return centroids


def _assign_zones(
    profiles: DataFrame, prev_centroids: list[Centroid], centroids: list[Centroid]
) -> DataFrame:
    cluster_index = _nearest_centroid(prev_centroids)
    zone_ids = np.argsort(
        np.argsort([temperature for temperature, *_ in centroids], kind="stable")
    ).tolist()
    return profiles.select(
        "country_name",
        get(lit(zone_ids), cluster_index).alias("zone"),
        sqrt(get(_squared_distances(centroids), cluster_index)).alias("distance"),
    )


def _squared_distances(centroids: list[Centroid]) -> Column:
    def squared_distance_sql(centroid: Centroid) -> str:
        diffs = [
            f"({name} - double('{value!r}'))"
            for name, value in zip(PROFILE_FEATURES, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
