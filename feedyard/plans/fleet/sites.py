"""Identify the fleet's main yards by clustering the positions of parked devices.

K-means first runs on a weighted grid of the positions, whose size depends on the area covered rather than
the number of readings. Further iterations over the exact positions refine the centroids and count their points.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import persisted

MAX_SITES = 8
CELL_DECIMALS = 3
CONVERGENCE_TOLERANCE_DEGREES = 0.001

_SITES_SCHEMA = pa.schema(
    {
        "site_no": pa.int32(),
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "point_count": pa.int64(),
    }
)


class Point(NamedTuple):
    latitude: float
    longitude: float


def get_parked_positions(status: DataFrame) -> DataFrame:
    """Return the valid positions of stationary devices. Excludes (0, 0), which devices report without a GPS fix."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return status.where(
        (F.col("speed") == 0) & is_in_range & ((latitude != 0) | (longitude != 0))
    ).select(*Point._fields)


def cluster_parking_sites(status: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """Return up to ``max_sites`` centroids, numbered south to north, with each cluster's count of parked readings."""
    points = get_parked_positions(status)
    centroids = _initial_centroids(points, max_sites)
    clusters: list[tuple[Point, Point, int]] = []
    while centroids:
        clusters = _assign_to_centroids(points, sorted(centroids))
        centroids = [mean for _, mean, _ in clusters]
        if all(
            math.dist(centroid, mean) <= CONVERGENCE_TOLERANCE_DEGREES
            for centroid, mean, _ in clusters
        ):
            break

    rows = [
        {"site_no": site_no, **centroid._asdict(), "point_count": count}
        for site_no, (centroid, _, count) in enumerate(clusters, 1)
    ]
    return status.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _SITES_SCHEMA)
    )


def _initial_centroids(points: DataFrame, max_sites: int) -> list[Point]:
    grid = points.groupBy(*[F.round(axis, CELL_DECIMALS) for axis in Point._fields])
    mean_columns = [F.avg(axis).alias(axis) for axis in Point._fields]
    with persisted(grid.agg(*mean_columns, F.count("*").alias("weight"))) as cells:
        first_cells = cells.select(*Point._fields).take(max_sites + 1)
        if len(first_cells) <= max_sites or max_sites == 1:
            return [Point(*row) for row in first_cells[:max_sites]]
        training_df = cells.select(
            array_to_vector(F.array(*Point._fields)).alias("features"), "weight"
        )
        model = KMeans(
            k=max_sites,
            weightCol="weight",
            initSteps=3,
            tol=CONVERGENCE_TOLERANCE_DEGREES,
            seed=0,
        ).fit(training_df)
        return [Point(*centroid.tolist()) for centroid in model.clusterCenters()]


def _assign_to_centroids(
    points: DataFrame, centroids: Sequence[Point]
) -> list[tuple[Point, Point, int]]:
    """Assign points to the nearest centroid (first on ties); return (centroid, mean, count) per non-empty cluster."""
    offsets = [
        (F.col("latitude") - centroid.latitude, F.col("longitude") - centroid.longitude)
        for centroid in centroids
    ]
    squared_distances = F.array(
        *[d_lat * d_lat + d_lon * d_lon for d_lat, d_lon in offsets]
    )
    nearest_index = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    cluster_stats = (
        points.groupBy(nearest_index)
        .agg(F.avg("latitude"), F.avg("longitude"), F.count("*"))
        .collect()
    )
    return [
        (centroids[index], Point(latitude, longitude), count)
        for index, latitude, longitude, count in sorted(cluster_stats)
    ]
